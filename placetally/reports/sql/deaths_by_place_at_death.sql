WITH last_seen AS (
    SELECT born, died, district, subdistrict
    FROM life_spans s
    LEFT JOIN placed_geocodes g ON g.pmi_id = s.pmi_id AND CAST(date_added_to_table AS DATE) <= died
    WHERE died <= DATE '2023-02-28' AND died < born + INTERVAL 19 YEAR
    QUALIFY row_number() OVER (
        PARTITION BY s.pmi_id ORDER BY date_added_to_table DESC, district DESC, subdistrict
    ) = 1
)
SELECT CAST(year(died) AS INTEGER) AS death_year,
       coalesce(district, 'Unknown District') AS district,
       coalesce(subdistrict, 'Unknown Subdistrict') AS subdistrict,
       count(*) AS deaths, count(*) FILTER (died < born + INTERVAL 1 YEAR) AS infant_deaths
FROM last_seen
GROUP BY 1, 2, 3

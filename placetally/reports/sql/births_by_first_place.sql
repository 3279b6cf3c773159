WITH first_seen AS (
    SELECT date_of_birth, district, CAST(date_added_to_table AS DATE) - date_of_birth AS wait
    FROM persons p
    LEFT JOIN placed_geocodes g ON g.pmi_id = p.pmi_id AND date_added_to_table >= date_of_birth
    WHERE date_of_birth BETWEEN DATE '2005-01-01' AND DATE '2023-02-28'
    QUALIFY row_number() OVER (
        PARTITION BY p.pmi_id ORDER BY date_added_to_table, district DESC
    ) = 1
)
SELECT coalesce(district, 'Unknown District') AS district,
       CAST(date_trunc('month', date_of_birth) AS DATE) AS birth_month, count(*) AS births,
       count(*) FILTER (wait <= 90) AS placed_in_90_days, avg(wait) AS mean_days_to_place
FROM first_seen
GROUP BY 1, 2

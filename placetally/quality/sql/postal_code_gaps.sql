WITH needed AS (
    SELECT lower(rtrim(r.postal_code, ' ')) AS postal_code, count(*) AS children
    FROM resolve_location r LEFT JOIN latest_usable_geocode g USING (pmi_id)
    WHERE g.district IS NULL AND r.postal_code IS NOT NULL
    GROUP BY 1
), mapped AS (
    SELECT postal_code, children, count(code) AS map_rows,
           count(DISTINCT subdistrict) AS subdistricts
    FROM needed LEFT JOIN conformed_postal_map ON code = postal_code
    GROUP BY postal_code, children
)
SELECT postal_code,
       CASE WHEN map_rows = 0 THEN 'unmapped' WHEN subdistricts = 0 THEN 'unusable'
            WHEN subdistricts > 1 THEN 'ambiguous' END AS problem,
       children, map_rows, subdistricts
FROM mapped
WHERE problem IS NOT NULL

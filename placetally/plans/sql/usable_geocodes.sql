-- The geocodes that count, numbered per person from the newest.
SELECT *,
       row_number() OVER (
           PARTITION BY pmi_id
           ORDER BY date_added_to_table DESC NULLS LAST, district NULLS LAST,
                    subdistrict NULLS LAST, postal_code NULLS LAST, suburb_id NULLS LAST,
                    suburb NULLS LAST
       ) AS recency
FROM geocodes
WHERE pmi_id IS NOT NULL AND coalesce(district, postal_code) IS NOT NULL

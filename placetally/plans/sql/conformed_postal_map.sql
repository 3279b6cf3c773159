-- The postal map with official places, each code's rows numbered from the preferred one.
SELECT lower(rtrim(m.postal_code, ' ')) AS code, m.suburb, o.district, o.subdistrict,
       count(*) OVER (PARTITION BY code) AS map_rows,
       row_number() OVER (
           PARTITION BY code
           ORDER BY o.district DESC NULLS LAST, o.subdistrict, m.suburb NULLS LAST
       ) AS preference
FROM postal_map m LEFT JOIN official_places o ON o.raw_name = m.subdistrict

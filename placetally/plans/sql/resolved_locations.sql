-- The preferred candidate of each person and date, with its official place.
SELECT c.* REPLACE (o.district AS district, o.subdistrict AS subdistrict)
FROM (FROM own_locations UNION ALL FROM fallback_locations) c
LEFT JOIN official_places o ON o.raw_name = c.subdistrict
QUALIFY row_number() OVER (
    PARTITION BY known_on, pmi_id
    ORDER BY o.district DESC NULLS LAST, o.subdistrict, c.suburb NULLS LAST
) = 1

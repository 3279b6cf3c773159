SELECT g.* REPLACE (coalesce(o.district, g.district) AS district,
                    coalesce(o.subdistrict, g.subdistrict) AS subdistrict)
FROM geocodes g LEFT JOIN official_places o ON o.raw_name = g.subdistrict

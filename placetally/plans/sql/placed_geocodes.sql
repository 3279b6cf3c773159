-- The geocodes that have an id and an official place, with that place.
SELECT g.pmi_id, g.postal_code, g.date_added_to_table, o.district, o.subdistrict
FROM geocodes g JOIN official_places o ON o.raw_name = g.subdistrict
WHERE g.pmi_id IS NOT NULL

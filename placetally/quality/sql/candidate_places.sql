-- The distinct official places among each child's candidates.
SELECT DISTINCT pmi_id, o.district, o.subdistrict
FROM location_candidates c JOIN official_places o ON o.raw_name = c.subdistrict

-- The official pair for every raw subdistrict that has one.
SELECT n.raw_name, h.district_map AS district, h.subdistrict_map AS subdistrict
FROM cleaned_names n JOIN place_hierarchy h ON n.spelling = lower(h.subdistrict_map)
WHERE n.place_level = 'subdistrict'

SELECT g.* REPLACE (d.clean_name AS district, s.clean_name AS subdistrict)
FROM geocodes g
LEFT JOIN cleaned_names d ON d.place_level = 'district' AND d.raw_name = g.district
LEFT JOIN cleaned_names s ON s.place_level = 'subdistrict' AND s.raw_name = g.subdistrict

SELECT g.district, g.subdistrict, d.clean_name AS clean_district,
       s.clean_name AS clean_subdistrict, count(*) AS row_count
FROM geocodes g
LEFT JOIN cleaned_names d ON d.place_level = 'district' AND d.raw_name = g.district
LEFT JOIN cleaned_names s ON s.place_level = 'subdistrict' AND s.raw_name = g.subdistrict
GROUP BY ALL

SELECT subdistrict, count(*) AS row_count, clean_name AS clean_subdistrict
FROM geocodes LEFT JOIN cleaned_names ON place_level = 'subdistrict' AND raw_name = subdistrict
GROUP BY ALL

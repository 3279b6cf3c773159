SELECT district, count(*) AS row_count, clean_name AS clean_district
FROM geocodes LEFT JOIN cleaned_names ON place_level = 'district' AND raw_name = district
GROUP BY ALL

SELECT district, subdistrict, sex, CAST(age_years AS VARCHAR) AS age_years, count(*) AS count
FROM assign_location
GROUP BY ALL

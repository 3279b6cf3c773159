SELECT district, subdistrict, sex, age_years, count(*) AS people FROM assign_location GROUP BY ALL

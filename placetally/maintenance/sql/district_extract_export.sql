SELECT district, count(*) AS people, count(DISTINCT subdistrict) AS subdistricts,
       count(*) - count(sex) AS null_sex, min(pmi_id) AS first_id, max(pmi_id) AS last_id
FROM assign_location
GROUP BY district

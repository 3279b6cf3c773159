SELECT district, subdistrict, count(*) AS registered,
       count(*) FILTER (survivor_id < pmi_id) AS surplus, registered - surplus AS people
FROM assign_location LEFT JOIN duplicate_registrations USING (pmi_id)
GROUP BY district, subdistrict

SELECT persons.* REPLACE (ifnull(persons.date_of_death, mortality.date_of_death) AS date_of_death)
FROM persons LEFT JOIN mortality USING (pmi_id)

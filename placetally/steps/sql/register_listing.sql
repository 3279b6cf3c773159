SELECT pmi_id, sex AS recorded_sex, date_of_birth AS recorded_birth, 'register' AS source
FROM persons

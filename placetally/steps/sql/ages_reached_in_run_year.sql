SELECT pmi_id, date_of_birth, CAST(2023 - year(date_of_birth) AS INTEGER) AS age_reached
FROM persons

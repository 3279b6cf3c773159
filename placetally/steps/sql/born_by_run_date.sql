SELECT pmi_id, date_of_birth, DATE '2023-02-28' AS run_date, date_of_birth <= run_date AS is_born
FROM persons

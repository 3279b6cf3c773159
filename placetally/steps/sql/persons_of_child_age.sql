SELECT pmi_id, sex, age_years, date_of_death FROM decoded_persons WHERE age_years BETWEEN 0 AND 18

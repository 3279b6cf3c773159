SELECT pmi_id, sex, age_years,
       CASE WHEN age_years >= 0
            THEN CAST(date_of_birth + to_years(age_years + 1) AS DATE) END AS next_birthday
FROM decoded_persons

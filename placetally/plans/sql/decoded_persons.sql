-- Everyone in the register with recoded sex and completed age on the reporting date.
SELECT pmi_id,
       CASE WHEN upper(rtrim(sex, ' ')) IN ('I', 'U', 'UNKNOWN', '') THEN 'Unknown'
            ELSE upper(rtrim(sex, ' ')) END AS sex,
       CAST(2023 - year(date_of_birth)
            - CAST(date_of_birth + to_years(CAST(2023 - year(date_of_birth) AS INTEGER))
                   > DATE '2023-02-28' AS INTEGER) AS INTEGER) AS age_years,
       date_of_birth,
       date_of_death
FROM persons

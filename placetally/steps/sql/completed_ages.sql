WITH spans AS (
    SELECT *, CAST(year(date_of_death) - year(date_of_birth) AS INTEGER) AS years
    FROM decoded_persons
)
SELECT pmi_id, age_years,
       years - CAST(date_of_birth + to_years(years) > date_of_death AS INTEGER) AS age_at_death
FROM spans

SELECT *, CAST(date_of_birth + to_years(age_reached) AS DATE) AS birthday
FROM ages_reached_in_run_year

SELECT age_years, count(*) AS people,
       count(*) FILTER (month(date_of_birth) = 1 AND day(date_of_birth) = 1) AS born_1_january,
       born_1_january / (people / CAST(365.25 AS DOUBLE)) AS times_expected
FROM living_cohort JOIN persons USING (pmi_id)
GROUP BY age_years

SELECT sex, age_years, count(*) AS people FROM living_cohort GROUP BY ALL

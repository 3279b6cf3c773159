SELECT row_number() OVER (ORDER BY age_years, pmi_id) AS position, * FROM living_cohort

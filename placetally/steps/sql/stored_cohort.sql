SELECT * FROM living_cohort

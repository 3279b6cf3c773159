SELECT * FROM living_people WHERE age_years <= 18

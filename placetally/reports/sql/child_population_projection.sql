WITH RECURSIVE hazards AS (
    SELECT age_years, 365.25 * sum(deaths) / nullif(sum(person_days), 0) AS hazard
    FROM child_mortality_rates
    WHERE calendar_year BETWEEN 2018 AND 2022
    GROUP BY age_years
), year_by_year(district, subdistrict, projection_year, age_years, people) AS (
    SELECT district, subdistrict, 2023, CAST(age AS INTEGER),
           CAST(count(*) FILTER (age_years = age) AS DOUBLE)
    FROM assign_location, range(19) AS ages(age)
    GROUP BY district, subdistrict, age
    UNION ALL
    SELECT district, subdistrict, projection_year + 1, age_years + older,
           people * exp(-coalesce(hazard, 0) * older)
    FROM year_by_year LEFT JOIN hazards USING (age_years), (VALUES (0), (1)) AS steps(older)
    WHERE projection_year < 2028 AND age_years < 18 AND (older = 1 OR age_years = 0)
)
SELECT * FROM year_by_year

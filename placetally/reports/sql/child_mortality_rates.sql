WITH stretches AS (
    SELECT CAST(y AS INTEGER) AS calendar_year, CAST(a AS INTEGER) AS age_years, died,
           greatest(make_date(y, 1, 1), CAST(born + to_years(age_years) AS DATE)) AS first_day,
           least(make_date(y, 12, 31), CAST(born + to_years(age_years + 1) AS DATE) - 1, died)
               AS last_day
    FROM life_spans, range(2005, 2023) years(y), range(19) ages(a)
    WHERE y - year(born) IN (a, a + 1)
)
SELECT calendar_year, age_years, CAST(sum(last_day - first_day + 1) AS BIGINT) AS person_days,
       count(*) FILTER (died BETWEEN first_day AND last_day) AS deaths,
       deaths * 365250 / person_days AS deaths_per_1000_years
FROM stretches
WHERE first_day <= last_day
GROUP BY calendar_year, age_years

-- What the birth forecast is tested on.
SELECT district, make_date(2022, m, 1) AS birth_month,
       coalesce(max(births) FILTER (b.birth_month = make_date(2022, m, 1)), 0) AS actual,
       coalesce(max(births) FILTER (b.birth_month = make_date(2021, m, 1)), 0) AS year_before
FROM births_by_first_place b, range(1, 13) months(m)
GROUP BY district, m
HAVING min(b.birth_month) < DATE '2022-01-01'

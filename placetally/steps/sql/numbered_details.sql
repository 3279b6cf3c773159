SELECT * REPLACE (CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS row_id)
FROM population_report
WHERE age_years <> '0 - 18'

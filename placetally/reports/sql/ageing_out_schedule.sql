WITH months AS (
    SELECT CAST(DATE '2023-03-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS month_start
    FROM range(12) t(n)
), leavers AS (
    SELECT district, date_trunc('month', date_of_birth + INTERVAL 19 YEAR) AS leaves
    FROM assign_location JOIN persons USING (pmi_id)
)
SELECT district, month_start, count(*) FILTER (leaves = month_start) AS leaving,
       count(*) FILTER (leaves > month_start) AS remaining
FROM leavers, months
GROUP BY ALL

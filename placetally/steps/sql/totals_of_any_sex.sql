WITH totals AS (
    SELECT 'Province Total' AS scope, count(*) AS people
    FROM assign_location WHERE route <> 'outside'
    UNION ALL SELECT 'Outside Province  Total', count(*)
    FROM assign_location WHERE route = 'outside'
    UNION ALL SELECT 'Grand Total', count(*) FROM assign_location
)
SELECT *, people / nullif(max(people) OVER (), 0) AS share FROM totals

WITH sexes AS (
    SELECT sex FROM living_cohort UNION SELECT unnest(['F', 'M', 'Unknown'])
), compared AS (
    SELECT s.sex,
           (SELECT count(*) FROM living_cohort c WHERE c.sex IS NOT DISTINCT FROM s.sex)
               AS cohort_people,
           CAST(coalesce(sum(count) FILTER (age_years <> '0 - 18'), 0) AS BIGINT) AS detail_people,
           max(count) FILTER (district = 'Province Total') AS province_total,
           max(count) FILTER (district = 'Outside Province  Total') AS outside_total,
           max(count) FILTER (district = 'Grand Total') AS grand_total
    FROM sexes s LEFT JOIN population_report r ON r.sex IS NOT DISTINCT FROM s.sex
    GROUP BY s.sex
)
SELECT *, cohort_people - coalesce(grand_total, 0) AS left_out FROM compared

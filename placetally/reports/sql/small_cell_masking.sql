SELECT * EXCLUDE (count),
       CASE WHEN count NOT BETWEEN 1 AND 4 THEN (count + 2) // 5 * 5 END AS shown_count,
       count BETWEEN 1 AND 4 AS masked
FROM population_report

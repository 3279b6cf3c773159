SELECT 1 AS stage_no, 'living_cohort' AS stage, count(*) AS row_count, 1 AS attempt
FROM living_cohort
UNION ALL SELECT 2, 'location_candidates', count(*), 1 FROM location_candidates
UNION ALL SELECT 3, 'resolve_location', count(*), 1 FROM resolve_location
UNION ALL SELECT 4, 'assign_location', count(*), 2 FROM assign_location
UNION ALL SELECT 5, 'population_report_refresh', count(*), 2 FROM population_report

WITH judged AS (
    SELECT CASE WHEN c.pmi_id IS NOT NULL AND m.pmi_id IS NULL THEN 'counted'
                WHEN c.pmi_id IS NOT NULL THEN 'counted_despite_notice'
                WHEN date_of_birth IS NULL THEN 'no_birth_date'
                WHEN date_of_birth > DATE '2023-02-28' THEN 'not_yet_born'
                WHEN p.age_years > 18 THEN 'other_age'
                WHEN date_of_death IS NOT NULL THEN 'dead_by_register'
                ELSE 'dead_by_notice' END AS verdict
    FROM decoded_persons p
    LEFT JOIN living_cohort c ON c.pmi_id = p.pmi_id
    LEFT JOIN (SELECT DISTINCT pmi_id FROM mortality) m ON m.pmi_id = p.pmi_id
)
SELECT outcome, count(verdict) AS people,
       count(verdict) / nullif((SELECT count(*) FROM persons), 0) AS share
FROM unnest(['no_birth_date', 'not_yet_born', 'other_age', 'dead_by_register', 'dead_by_notice',
             'counted_despite_notice', 'counted']) outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome

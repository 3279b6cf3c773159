SELECT * EXCLUDE (known_on)
FROM living_cohort JOIN own_locations USING (pmi_id)
WHERE isinf(known_on)

SELECT * EXCLUDE (known_on)
FROM living_cohort JOIN resolved_locations USING (pmi_id)
WHERE isinf(known_on)

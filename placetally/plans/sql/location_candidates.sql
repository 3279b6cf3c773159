SELECT * EXCLUDE (known_on)
FROM living_cohort JOIN (FROM own_locations UNION FROM fallback_locations) USING (pmi_id)
WHERE isinf(known_on)

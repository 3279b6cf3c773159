-- The living children with their address, place and route.
SELECT * EXCLUDE (known_on) FROM living_cohort JOIN placements USING (pmi_id) WHERE isinf(known_on)

SELECT pmi_id, postal_code, suburb, district, subdistrict
FROM living_cohort JOIN fallback_locations USING (pmi_id)
WHERE isinf(known_on)

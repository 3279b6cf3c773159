SELECT pmi_id, sex, age_years, postal_code, suburb, district, subdistrict
FROM living_cohort JOIN resolved_locations USING (pmi_id)
WHERE isinf(known_on)

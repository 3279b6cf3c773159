SELECT pmi_id, sex, age_years
FROM preferred_candidates
WHERE coalesce(address_line1, address_line2, address_line3, address_line4, postal_code,
               district, subdistrict) IS NULL

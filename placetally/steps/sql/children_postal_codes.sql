SELECT pmi_id, a.postal_code AS address_code, g.postal_code AS geocode_code,
       coalesce(address_code, geocode_code) AS postal_code
FROM living_cohort
LEFT JOIN latest_active_address a USING (pmi_id)
LEFT JOIN latest_usable_geocode g USING (pmi_id)

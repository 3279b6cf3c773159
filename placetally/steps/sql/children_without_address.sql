SELECT * FROM living_cohort ANTI JOIN usable_addresses USING (pmi_id)

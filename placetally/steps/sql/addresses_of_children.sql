SELECT * FROM addresses SEMI JOIN living_cohort USING (pmi_id)

SELECT pmi_id, sex, age_years, district, subdistrict, route FROM placed_children

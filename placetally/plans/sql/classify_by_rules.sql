SELECT pmi_id, date_added_to_table, route, rule_id, district, subdistrict FROM classified_addresses

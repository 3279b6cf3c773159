SELECT pmi_id, 'address' AS event, CAST(date_added_to_table AS DATE) AS day FROM addresses
UNION ALL SELECT pmi_id, 'geocode', CAST(date_added_to_table AS DATE) FROM geocodes
UNION ALL SELECT pmi_id, 'death notice', date_of_death FROM mortality

SELECT pmi_id, COLUMNS('address_line'), postal_code, district, subdistrict
FROM placed_children
WHERE route = 'no_address'

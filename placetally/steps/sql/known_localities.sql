SELECT * FROM postal_map UNION SELECT postal_code, suburb, district, subdistrict FROM geocodes

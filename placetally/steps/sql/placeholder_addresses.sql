SELECT *
FROM addresses
WHERE concat_ws('|', address_line1, address_line2, address_line3, address_line4) ILIKE '%xx%'

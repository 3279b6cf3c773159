-- Every home that each id ever gave.
SELECT DISTINCT pmi_id, lower(rtrim(address_line1, ' ')) AS home_line,
       lower(rtrim(postal_code, ' ')) AS home_code
FROM addresses
WHERE pmi_id IS NOT NULL AND home_line <> '' AND home_code <> ''
  AND concat_ws('|', address_line1, address_line2, address_line3, address_line4) NOT ILIKE '%xx%'

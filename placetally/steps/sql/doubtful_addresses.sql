SELECT *
FROM addresses
WHERE is_active IS DISTINCT FROM 0
  AND (rtrim(postal_code, ' ') = '' OR date_added_to_table >= TIMESTAMP '2023-03-01')

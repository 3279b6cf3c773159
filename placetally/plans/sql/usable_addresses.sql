-- The addresses that count, numbered per person from the newest.
SELECT * EXCLUDE (is_active),
       row_number() OVER (
           PARTITION BY pmi_id
           ORDER BY date_added_to_table DESC NULLS LAST, postal_code, address_line1 NULLS LAST,
                    address_line2 NULLS LAST, address_line3 NULLS LAST, address_line4 NULLS LAST
       ) AS recency
FROM addresses
WHERE pmi_id IS NOT NULL AND is_active = 1 AND postal_code IS NOT NULL

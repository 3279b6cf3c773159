SELECT *, count(*) OVER repeats AS copies, CAST(year(date_added_to_table) AS INTEGER) AS added_year
FROM addresses
WINDOW repeats AS (
    PARTITION BY pmi_id, is_active, date_added_to_table, lower(rtrim(postal_code, ' ')),
                 lower(rtrim(address_line1, ' ')), lower(rtrim(address_line2, ' ')),
                 lower(rtrim(address_line3, ' ')), lower(rtrim(address_line4, ' '))
)
QUALIFY row_number() OVER (
    repeats ORDER BY address_line1, address_line2, address_line3, address_line4, postal_code
) = 1

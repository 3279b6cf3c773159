WITH kept AS (
    SELECT pmi_id, date_added_to_table AS added, lower(rtrim(address_line1, ' ')) AS line,
           lower(rtrim(postal_code, ' ')) AS code
    FROM addresses
    WHERE pmi_id IS NOT NULL AND postal_code IS NOT NULL AND date_added_to_table IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pmi_id, date_added_to_table ORDER BY postal_code, address_line1 NULLS LAST
    ) = 1
), marked AS (
    SELECT *, [line, code] IS DISTINCT FROM
              lag([line, code]) OVER (PARTITION BY pmi_id ORDER BY added) AS is_new
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY pmi_id ORDER BY added) AS spell_no
    FROM marked
)
SELECT pmi_id, spell_no, line AS address_line1, code AS postal_code, min(added) AS valid_from,
       lead(min(added)) OVER (PARTITION BY pmi_id ORDER BY spell_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY pmi_id, spell_no, line, code

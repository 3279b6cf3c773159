SELECT a.pmi_id, a.postal_code, a.date_added_to_table, coalesce(m.map_rows, 0) AS map_rows,
       m.suburb, m.district, m.subdistrict
FROM addresses a
LEFT JOIN conformed_postal_map m ON m.code = lower(rtrim(a.postal_code, ' ')) AND m.preference = 1

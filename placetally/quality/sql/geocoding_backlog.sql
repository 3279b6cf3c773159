SELECT a.pmi_id,
       CASE WHEN g.pmi_id IS NULL THEN 'never_geocoded'
            WHEN a.date_added_to_table > coalesce(g.date_added_to_table, TIMESTAMP '-infinity')
            THEN 'address_newer'
            WHEN lower(rtrim(g.postal_code, ' ')) <> lower(rtrim(a.postal_code, ' '))
            THEN 'code_differs' END AS reason,
       a.postal_code, a.date_added_to_table AS address_added, g.date_added_to_table AS geocode_added
FROM latest_active_address a LEFT JOIN latest_usable_geocode g ON g.pmi_id = a.pmi_id
WHERE reason IS NOT NULL

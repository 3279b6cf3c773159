SELECT pmi_id, route,
       CASE WHEN g.district IS NOT NULL THEN 'geocode_unmatched'
            WHEN c.postal_code IS NULL THEN 'no_postal_code'
            WHEN m.code IS NULL THEN 'code_unmapped'
            ELSE 'map_name_unmatched' END AS cause,
       address_line1, address_line2, address_line3, address_line4, c.postal_code
FROM placed_children c
LEFT JOIN latest_usable_geocode g USING (pmi_id)
LEFT JOIN conformed_postal_map m ON m.code = lower(rtrim(c.postal_code, ' ')) AND m.preference = 1
WHERE route <> 'resolved'

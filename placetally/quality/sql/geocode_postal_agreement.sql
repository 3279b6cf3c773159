SELECT o.subdistrict AS geocode_subdistrict,
       coalesce(m.subdistrict, 'Unknown Subdistrict') AS postal_subdistrict, count(*) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY o.subdistrict) AS share,
       geocode_subdistrict = postal_subdistrict AS agrees
FROM latest_active_address a
JOIN latest_usable_geocode g USING (pmi_id)
JOIN official_places o ON o.raw_name = g.subdistrict
LEFT JOIN conformed_postal_map m ON m.code = lower(rtrim(a.postal_code, ' ')) AND m.preference = 1
GROUP BY o.subdistrict, m.subdistrict

SELECT g.pmi_id, g.date_added_to_table, o.district, o.subdistrict,
       CASE WHEN d.spelling = lower(o.district) THEN 'confirmed'
            WHEN o.district IS NOT NULL AND coalesce(d.spelling, '') = '' THEN 'filled'
            WHEN o.district IS NOT NULL THEN 'overruled'
            WHEN coalesce(s.spelling, '') = '' THEN 'missing'
            ELSE 'unmatched' END AS status
FROM geocodes g
LEFT JOIN official_places o ON o.raw_name = g.subdistrict
LEFT JOIN cleaned_names d ON d.place_level = 'district' AND d.raw_name = g.district
LEFT JOIN cleaned_names s ON s.place_level = 'subdistrict' AND s.raw_name = g.subdistrict

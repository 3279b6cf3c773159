-- What the place model is taught and tested on.
WITH labelled AS (
    SELECT a.pmi_id,
           CASE WHEN o.subdistrict IS NOT NULL THEN o.subdistrict
                WHEN n.spelling IS NOT NULL
                 AND n.spelling NOT IN (SELECT lower(district_map) FROM place_hierarchy)
                THEN 'Outside Province' END AS label
    FROM latest_active_address a
    LEFT JOIN latest_usable_geocode g
           ON g.pmi_id = a.pmi_id AND g.date_added_to_table >= a.date_added_to_table
    LEFT JOIN official_places o ON o.raw_name = g.subdistrict
    LEFT JOIN cleaned_names n ON n.place_level = 'district' AND n.raw_name = g.district
)
SELECT pmi_id,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN pmi_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS split,
       label
FROM labelled

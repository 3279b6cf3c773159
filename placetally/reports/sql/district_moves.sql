-- Every change of official district in the dated geocodes.
SELECT pmi_id,
       lag(max(district)) OVER (PARTITION BY pmi_id ORDER BY date_added_to_table) AS from_district,
       max(district) AS to_district, date_added_to_table AS moved_at
FROM placed_geocodes
WHERE date_added_to_table IS NOT NULL
GROUP BY pmi_id, date_added_to_table
QUALIFY from_district <> to_district

SELECT pmi_id, district, subdistrict,
       CASE WHEN subdistrict IS NULL THEN 'unresolved' ELSE 'resolved' END AS side
FROM resolve_location

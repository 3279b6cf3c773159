SELECT pmi_id, o.district AS old_district, o.subdistrict AS old_subdistrict, o.route AS old_route,
       n.district AS new_district, n.subdistrict AS new_subdistrict, n.route AS new_route
FROM assign_location n JOIN placements o USING (pmi_id)
WHERE o.known_on = DATE '2022-02-28'
  AND (o.district <> n.district OR o.subdistrict <> n.subdistrict OR o.route <> n.route)

WITH shares AS (
    SELECT subdistrict, count(*) OVER (PARTITION BY pmi_id) AS n FROM candidate_places
)
SELECT district_map AS district, subdistrict_map AS subdistrict,
       (SELECT count(*) FROM resolve_location r WHERE r.subdistrict = subdistrict_map)
           AS reported_people,
       coalesce(sum(1 / n), 0) AS shared_people, count(*) FILTER (n > 1) AS ambiguous_people
FROM place_hierarchy LEFT JOIN shares s ON s.subdistrict = subdistrict_map
GROUP BY district_map, subdistrict_map

WITH places(district, subdistrict) AS (
    SELECT district_map, subdistrict_map FROM place_hierarchy
    UNION ALL SELECT 'Unknown District', 'Unknown Subdistrict'
    UNION ALL SELECT 'Outside Province', 'Outside Province'
), grid AS (
    SELECT * FROM places, unnest(['F', 'M', 'Unknown']) s(sex), range(19) a(age)
)
SELECT g.district, g.subdistrict, g.sex, CAST(age AS INTEGER) AS age_years,
       count(*) FILTER (c.age_years = age) AS people, count(pmi_id) AS people_up_to_age
FROM grid g
LEFT JOIN assign_location c
       ON c.subdistrict = g.subdistrict AND c.age_years <= age
      AND g.sex = CASE WHEN c.sex IN ('F', 'M') THEN c.sex ELSE 'Unknown' END
GROUP BY g.district, g.subdistrict, g.sex, age

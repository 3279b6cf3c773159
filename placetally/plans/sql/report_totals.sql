WITH scopes(label, routes) AS (
    VALUES ('Province Total', ['resolved', 'no_address', 'rule']),
           ('Outside Province  Total', ['outside']),
           ('Grand Total', ['resolved', 'no_address', 'rule', 'outside'])
)
SELECT label AS district, label AS subdistrict, s.sex, '0 - 18' AS age_years,
       (SELECT count(*) FROM assign_location a
        WHERE a.sex = s.sex AND list_contains(routes, a.route)) AS count
FROM scopes, unnest(['F', 'M', 'Unknown']) s(sex)

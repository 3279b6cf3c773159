WITH counted AS (
    SELECT district, subdistrict, CASE WHEN sex IN ('F', 'M') THEN sex ELSE 'Unknown' END AS sex
    FROM assign_location
    UNION ALL SELECT district, subdistrict, 'All' FROM assign_location
), overall AS (
    SELECT sex, count(*) AS n FROM counted GROUP BY ALL
), districts AS (
    SELECT district, sex, count(*) AS n FROM counted GROUP BY ALL
), subdistricts AS (
    SELECT district, subdistrict, sex, count(*) AS n FROM counted GROUP BY ALL
)
SELECT 'subdistrict' AS place_level, district, subdistrict, sex, s.n AS people,
       s.n / d.n AS share_of_parent
FROM subdistricts s JOIN districts d USING (district, sex)
UNION ALL
SELECT 'district', district, NULL, sex, d.n, d.n / o.n FROM districts d JOIN overall o USING (sex)
UNION ALL
SELECT 'all', NULL, NULL, sex, n, NULL FROM overall

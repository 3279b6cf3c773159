WITH tally AS (
    SELECT lower(rtrim(postal_code, ' ')) AS code, district, subdistrict,
           count(DISTINCT pmi_id) AS votes
    FROM placed_geocodes
    WHERE code <> ''
    GROUP BY ALL
)
SELECT code AS postal_code, district, subdistrict, votes,
       votes / sum(votes) OVER (PARTITION BY code) AS share,
       CASE WHEN NOT EXISTS (SELECT 1 FROM conformed_postal_map m WHERE m.code = t.code) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM conformed_postal_map m
                         WHERE m.code = t.code AND m.subdistrict = t.subdistrict) THEN 'confirmed'
            ELSE 'contradicted' END AS status
FROM tally t
QUALIFY row_number() OVER (PARTITION BY code ORDER BY votes DESC, subdistrict) = 1

WITH suburbs AS (
    SELECT district, subdistrict, lower(rtrim(suburb, ' ')) AS suburb, count(*) AS people,
           count(*) / sum(count(*)) OVER (PARTITION BY subdistrict) AS share
    FROM resolve_location
    WHERE subdistrict IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT district, subdistrict,
       CAST(row_number() OVER (PARTITION BY subdistrict ORDER BY people DESC, suburb) AS INTEGER)
           AS suburb_rank,
       suburb, people, share
FROM suburbs
WHERE suburb <> ''
QUALIFY suburb_rank <= 5

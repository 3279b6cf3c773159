WITH bars AS (
    SELECT district, CASE WHEN sex IN ('F', 'M') THEN sex ELSE 'Unknown' END AS sex,
           least(age_years // 5 * 5, 85) AS age_from, count(*) AS people
    FROM living_people JOIN placements USING (pmi_id)
    WHERE isinf(known_on)
    GROUP BY 1, 2, 3
)
SELECT *, people / sum(people) OVER (PARTITION BY district) AS share_of_district FROM bars

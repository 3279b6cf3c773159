WITH phrased AS (
    SELECT lower(trim(address_line3, ' ')) AS phrase, * FROM placed_children WHERE phrase <> ''
), totals AS (
    SELECT phrase, count(*) FILTER (route = 'outside') AS outside_people,
           count(*) FILTER (route = 'resolved') AS resolved_people
    FROM phrased
    GROUP BY phrase
)
SELECT phrase, district, subdistrict, outside_people, resolved_people,
       count(*) / resolved_people AS confidence
FROM phrased JOIN totals USING (phrase)
WHERE route = 'resolved' AND outside_people >= 1 AND resolved_people >= 3
GROUP BY phrase, district, subdistrict, outside_people, resolved_people
HAVING 5 * count(*) >= 4 * resolved_people

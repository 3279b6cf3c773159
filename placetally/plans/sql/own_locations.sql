-- Everyone's newest address and geocode as known at the end of each past reporting date, and as
-- known from the whole history (an infinite date).
WITH days AS (
    SELECT make_date(y, 2, 28) AS known_on FROM range(2019, 2024) t(y)
    UNION ALL SELECT DATE 'infinity'
), known_address AS (
    SELECT DISTINCT ON (known_on, pmi_id) *
    FROM days JOIN usable_addresses ON coalesce(CAST(date_added_to_table AS DATE) <= known_on, true)
    ORDER BY recency
), known_geocode AS (
    SELECT DISTINCT ON (known_on, pmi_id) *
    FROM days JOIN usable_geocodes ON coalesce(CAST(date_added_to_table AS DATE) <= known_on, true)
    ORDER BY recency
)
SELECT known_on, pmi_id, address_line1, address_line2, address_line3, address_line4,
       coalesce(a.postal_code, g.postal_code) AS postal_code,
       suburb_id, suburb, district, subdistrict
FROM (SELECT known_on, pmi_id FROM persons, days)
LEFT JOIN known_address a USING (known_on, pmi_id)
LEFT JOIN known_geocode g USING (known_on, pmi_id)

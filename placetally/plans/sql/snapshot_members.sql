-- The children who were alive on each past reporting date, with their place on that date.
WITH lives AS (
    SELECT pmi_id, sex, date_of_birth,
           least(p.date_of_death,
                 (SELECT min(date_of_death) FROM mortality m WHERE m.pmi_id = p.pmi_id)) AS died
    FROM decoded_persons p
), aged AS (
    SELECT *, CAST(year(known_on) - year(date_of_birth) AS INTEGER) AS years,
           years - CAST(date_of_birth + to_years(years) > known_on AS INTEGER) AS age_years
    FROM lives JOIN placements USING (pmi_id)
    WHERE isfinite(known_on)
)
SELECT known_on AS snapshot_date, pmi_id, district, subdistrict, sex, age_years, died
FROM aged
WHERE age_years BETWEEN 0 AND 18 AND (died IS NULL OR died > known_on)

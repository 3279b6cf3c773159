WITH RECURSIVE residents AS (
    SELECT h.*, c.sex, p.date_of_birth
    FROM living_cohort c JOIN persons p USING (pmi_id) JOIN homes_given h USING (pmi_id)
), links AS (
    SELECT DISTINCT a.pmi_id, b.pmi_id AS other
    FROM residents a JOIN residents b USING (date_of_birth, home_line, home_code)
    WHERE (a.sex = 'M' AND b.sex = 'F' OR a.sex = 'F' AND b.sex = 'M') IS NOT TRUE
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.pmi_id, l.other FROM reachable r JOIN links l ON l.pmi_id = r.other
)
SELECT pmi_id, min(other) AS survivor_id, count(*) AS group_size
FROM reachable
GROUP BY pmi_id
HAVING group_size > 1

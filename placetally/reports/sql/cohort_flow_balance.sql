WITH journeys AS (
    SELECT o.district AS was, c.district AS now, o.died <= DATE '2023-02-28' AS dead
    FROM (SELECT * FROM snapshot_members WHERE snapshot_date = DATE '2022-02-28') o
    FULL JOIN (SELECT * FROM snapshot_members WHERE snapshot_date = DATE '2023-02-28') c
    USING (pmi_id)
), districts(district) AS (
    SELECT was FROM journeys UNION SELECT now FROM journeys
)
SELECT district,
       count(*) FILTER (was = district) AS opening,
       count(*) FILTER (was IS NULL) AS born,
       count(*) FILTER (was <> district) AS moved_in,
       count(*) FILTER (now <> district) AS moved_out,
       count(*) FILTER (now IS NULL AND dead) AS died,
       count(*) FILTER (now IS NULL AND dead IS NOT TRUE) AS aged_out,
       count(*) FILTER (now = district) AS closing
FROM districts JOIN journeys ON district IN (was, now)
GROUP BY district

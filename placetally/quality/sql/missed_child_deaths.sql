WITH deaths AS (
    SELECT died, p.date_of_death IS NOT NULL AS registered,
           EXISTS (SELECT 1 FROM mortality m
                   WHERE m.pmi_id = p.pmi_id AND m.date_of_death IS NOT NULL) AS notified
    FROM life_spans JOIN persons p USING (pmi_id)
    WHERE died <= DATE '2023-02-28' AND died < born + INTERVAL 19 YEAR
)
SELECT CAST(year(died) AS INTEGER) AS death_year,
       count(*) FILTER (registered AND notified) AS in_both,
       count(*) FILTER (registered) - in_both AS register_only,
       count(*) FILTER (notified) - in_both AS notice_only,
       (in_both + register_only + 1) * (in_both + notice_only + 1) / (in_both + 1) - 1 - count(*)
           AS estimated_missed
FROM deaths
GROUP BY 1

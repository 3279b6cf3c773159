WITH matches AS (
    SELECT r.rule_id, o.subdistrict = r.subdistrict AS confirmed,
           CASE WHEN array_to_string(r.lines, '|') ILIKE '%xx%' THEN 'blocked'
                WHEN r.precedence = 1 THEN 'won' ELSE 'shadowed' END AS fate
    FROM latest_active_address
    JOIN rule_matches r ON r.lines = [address_line1, address_line2, address_line3, address_line4]
    LEFT JOIN latest_usable_geocode g USING (pmi_id)
    LEFT JOIN official_places o ON o.raw_name = g.subdistrict
)
SELECT rule_id, count(fate) AS matched, count(*) FILTER (fate = 'blocked') AS blocked,
       count(*) FILTER (fate = 'won') AS won, count(*) FILTER (fate = 'shadowed') AS shadowed,
       count(confirmed) FILTER (fate = 'won') AS checked,
       avg(CAST(confirmed AS INTEGER)) FILTER (fate = 'won') AS confirmed_share
FROM address_rules LEFT JOIN matches USING (rule_id)
GROUP BY rule_id

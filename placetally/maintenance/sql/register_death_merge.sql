SELECT p.pmi_id, p.sex, p.date_of_birth,
       coalesce(p.date_of_death, min(m.date_of_death)) AS date_of_death,
       CASE WHEN p.date_of_death IS NOT NULL THEN 'register'
            WHEN count(m.date_of_death) > 0 THEN 'mortality' END AS death_source,
       list_unique(list_append(list(m.date_of_death), p.date_of_death)) > 1 AS dates_conflict,
       count(m.pmi_id) > count(m.date_of_death) AS has_undated_notice
FROM persons p LEFT JOIN mortality m ON m.pmi_id = p.pmi_id
GROUP BY p.pmi_id, p.sex, p.date_of_birth, p.date_of_death

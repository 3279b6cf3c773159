-- Birth and best known death of everyone whose dates are possible.
SELECT p.pmi_id, date_of_birth AS born, coalesce(p.date_of_death, min(m.date_of_death)) AS died
FROM persons p LEFT JOIN mortality m ON m.pmi_id = p.pmi_id
GROUP BY p.pmi_id, date_of_birth, p.date_of_death
HAVING born <= coalesce(died, born)

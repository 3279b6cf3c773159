-- The living of any age. An undated death notice leaves a death in doubt.
SELECT pmi_id, sex, age_years
FROM decoded_persons p
WHERE age_years >= 0
  AND date_of_death IS NULL
  AND (NOT EXISTS (SELECT 1 FROM mortality m WHERE m.pmi_id = p.pmi_id)
       OR EXISTS (SELECT 1 FROM mortality m WHERE m.pmi_id = p.pmi_id AND m.date_of_death IS NULL))

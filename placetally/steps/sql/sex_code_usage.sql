SELECT p.sex AS recorded_sex, d.sex, count(*) AS people
FROM persons p JOIN decoded_persons d USING (pmi_id)
GROUP BY ALL

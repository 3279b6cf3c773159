-- What the postal codes are grouped by.
SELECT lower(rtrim(postal_code, ' ')) AS postal_code, count(*) AS people,
       count(*) FILTER (age_years <= 4) / people AS share_0_4,
       count(*) FILTER (age_years BETWEEN 5 AND 18) / people AS share_5_18,
       count(*) FILTER (age_years BETWEEN 19 AND 59) / people AS share_19_59,
       count(*) FILTER (age_years >= 60) / people AS share_60_up
FROM living_people JOIN latest_active_address USING (pmi_id)
WHERE rtrim(postal_code, ' ') <> ''
GROUP BY 1

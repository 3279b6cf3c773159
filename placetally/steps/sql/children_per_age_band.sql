SELECT CASE WHEN age_years < 1 THEN 'age_0' WHEN age_years < 5 THEN 'age_1_4'
            WHEN age_years < 10 THEN 'age_5_9' WHEN age_years < 15 THEN 'age_10_14'
            ELSE 'age_15_18' END AS age_band,
       sex, count(*) AS people
FROM living_cohort
GROUP BY ALL

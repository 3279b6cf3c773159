SELECT district, subdistrict,
       count(*) FILTER (age_years = 0) AS age_0,
       count(*) FILTER (age_years BETWEEN 1 AND 4) AS age_1_4,
       count(*) FILTER (age_years BETWEEN 5 AND 9) AS age_5_9,
       count(*) FILTER (age_years BETWEEN 10 AND 14) AS age_10_14,
       count(*) FILTER (age_years BETWEEN 15 AND 18) AS age_15_18,
       count(*) AS people,
       100 * count(*) FILTER (sex = 'M') / nullif(count(*) FILTER (sex = 'F'), 0)
           AS males_per_100_females,
       list(age_years ORDER BY age_years)[(count(*) + 1) // 2] AS median_age
FROM assign_location
GROUP BY district, subdistrict

SELECT snapshot_date, district, subdistrict, sex, age_years, count(*) AS people
FROM snapshot_members
GROUP BY ALL

SELECT lower(rtrim(address_line1, ' ')) AS home_line, lower(rtrim(postal_code, ' ')) AS home_code,
       count(*) AS children, count(*) FILTER (age_years < 5) AS under_five,
       min(age_years) AS youngest, max(age_years) AS oldest
FROM living_cohort JOIN latest_active_address USING (pmi_id)
WHERE home_line <> '' AND home_code <> ''
  AND concat_ws('|', address_line1, address_line2, address_line3, address_line4) NOT ILIKE '%xx%'
GROUP BY ALL

-- What the postal map offers to those whose geocode names no district.
SELECT o.* REPLACE (m.suburb AS suburb, m.district AS district, m.subdistrict AS subdistrict)
FROM own_locations o
LEFT JOIN postal_map m ON lower(rtrim(m.postal_code, ' ')) = lower(rtrim(o.postal_code, ' '))
WHERE o.district IS NULL

WITH lines AS (
    SELECT DISTINCT lower(rtrim(postal_code, ' ')) AS code, lower(rtrim(address_line1, ' ')) AS line
    FROM addresses
), described AS (
    SELECT *, regexp_replace(line, '[^0-9]', '', 'g') AS number,
           list_distinct([substring(line, n, 3) FOR n IN range(1, length(line) - 1)]) AS grams
    FROM lines
    WHERE code <> '' AND length(line) >= 3 AND number <> ''
)
SELECT code AS postal_code, a.line AS line_a, b.line AS line_b,
       len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM described a JOIN described b USING (code, number)
WHERE a.line < b.line AND similarity >= 0.6

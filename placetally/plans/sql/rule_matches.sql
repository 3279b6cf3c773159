-- Every distinct set of address lines with each rule that matches it, the winner numbered 1.
WITH texts AS (
    SELECT DISTINCT [address_line1, address_line2, address_line3, address_line4] AS lines
    FROM addresses
), searches AS (
    SELECT rule_id, line_number, needle
    FROM address_rules, unnest(line_numbers) l(line_number), unnest(needles) n(needle)
), hits AS (
    SELECT DISTINCT lines, rule_id
    FROM texts JOIN searches ON contains(lower(lines[line_number]), lower(needle))
)
SELECT lines, rule_id, district, subdistrict,
       row_number() OVER (
           PARTITION BY lines
           ORDER BY CASE WHEN overwrites THEN rule_id END DESC NULLS LAST, rule_id
       ) AS precedence
FROM hits JOIN address_rules USING (rule_id)

WITH phrases AS (
    SELECT list(regexp_escape(find_text) ORDER BY fix_id) AS patterns
    FROM name_fixes
    WHERE place_level = 'subdistrict' AND fix_kind = 'remove'
)
SELECT subdistrict, count(*) AS row_count,
       list_reduce(list_prepend(subdistrict, patterns),
                   lambda name, pattern: regexp_replace(name, pattern, '', 'gi')) AS stripped
FROM geocodes, phrases
GROUP BY subdistrict, patterns

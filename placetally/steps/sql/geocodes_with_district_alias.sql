SELECT *
FROM geocodes
WHERE lower(rtrim(district, ' ')) IN (
    SELECT lower(rtrim(find_text, ' '))
    FROM name_fixes
    WHERE place_level = 'district' AND fix_kind = 'rename'
)

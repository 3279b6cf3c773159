-- Every raw place name with the result of applying its level's fixes one after another.
WITH RECURSIVE fixes AS (
    SELECT *, row_number() OVER (PARTITION BY place_level ORDER BY fix_id) AS step FROM name_fixes
), raw_names AS (
    SELECT 'district' AS place_level, district AS raw_name FROM geocodes
    UNION SELECT 'subdistrict', subdistrict FROM geocodes
    UNION SELECT 'subdistrict', subdistrict FROM postal_map
), progress AS (
    SELECT place_level, raw_name, raw_name AS clean_name, CAST(0 AS BIGINT) AS step
    FROM raw_names
    WHERE raw_name IS NOT NULL
    UNION ALL
    SELECT p.place_level, p.raw_name,
           CASE WHEN f.fix_kind = 'remove'
                THEN regexp_replace(p.clean_name, regexp_escape(f.find_text), '', 'gi')
                WHEN lower(rtrim(p.clean_name, ' ')) = lower(rtrim(f.find_text, ' '))
                THEN f.new_text
                ELSE p.clean_name END,
           f.step
    FROM progress p JOIN fixes f ON f.place_level = p.place_level AND f.step = p.step + 1
)
SELECT place_level, raw_name, clean_name, lower(rtrim(clean_name, ' ')) AS spelling
FROM progress
QUALIFY step = max(step) OVER (PARTITION BY place_level)

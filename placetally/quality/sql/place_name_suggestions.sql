-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per code point.
WITH rejected AS (
    SELECT spelling, count(*) AS row_count, count(DISTINCT pmi_id) AS people
    FROM geocodes JOIN cleaned_names ON place_level = 'subdistrict' AND raw_name = subdistrict
    WHERE spelling <> '' AND spelling NOT IN (SELECT lower(subdistrict_map) FROM place_hierarchy)
    GROUP BY spelling
), distances AS (
    SELECT spelling, subdistrict_map, row_id, lower(subdistrict_map) AS name,
           levenshtein(
               array_to_string([chr(1 + strpos(name, c)::INT) FOR c IN split(spelling, '')], ''),
               array_to_string([chr(1 + strpos(name, c)::INT) FOR c IN split(name, '')], '')
           ) AS edits
    FROM rejected, place_hierarchy
)
SELECT r.*, subdistrict_map AS suggestion, CAST(edits AS INTEGER) AS edit_distance
FROM rejected r LEFT JOIN distances d ON d.spelling = r.spelling AND edits <= 2
QUALIFY row_number() OVER (PARTITION BY r.spelling ORDER BY edits, row_id) = 1

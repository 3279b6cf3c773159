WITH history AS (
    SELECT 'mortality' AS table_name, pmi_id, date_of_death AS day, count(*) AS copies
    FROM mortality t GROUP BY t, pmi_id, day
    UNION ALL
    SELECT 'addresses', pmi_id, CAST(date_added_to_table AS DATE) AS day, count(*)
    FROM addresses t GROUP BY t, pmi_id, day
    UNION ALL
    SELECT 'geocodes', pmi_id, CAST(date_added_to_table AS DATE) AS day, count(*)
    FROM geocodes t GROUP BY t, pmi_id, day
), tallies AS (
    SELECT table_name, sum(copies) AS total, MAP {
        'null_id': sum(copies) FILTER (h.pmi_id IS NULL),
        'orphan_id': sum(copies) FILTER (h.pmi_id IS NOT NULL AND p.pmi_id IS NULL),
        'undated': sum(copies) FILTER (day IS NULL),
        'future_date': sum(copies) FILTER (day > DATE '2023-02-28'),
        'repeated_row': sum(copies - 1)
    } AS failures
    FROM unnest(['mortality', 'addresses', 'geocodes']) names(table_name)
    LEFT JOIN history h USING (table_name)
    LEFT JOIN persons p ON p.pmi_id = h.pmi_id
    GROUP BY table_name
    UNION ALL
    SELECT 'persons', count(*), MAP {
        'no_birth_date': count(*) FILTER (date_of_birth IS NULL),
        'future_birth': count(*) FILTER (date_of_birth > DATE '2023-02-28'),
        'death_before_birth': count(*) FILTER (date_of_death < date_of_birth),
        'unexpected_sex': count(*) FILTER (
            sex IS NULL OR lower(rtrim(sex, ' ')) NOT IN ('m', 'f', 'i', 'u', 'unknown', '')
        )
    }
    FROM persons
    UNION ALL
    SELECT 'postal_map', count(*), MAP {
        'null_code': count(*) - count(postal_code),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postal_map))
    }
    FROM postal_map
)
SELECT table_name, entry.key AS check_name, CAST(coalesce(entry.value, 0) AS BIGINT) AS failed_rows,
       CAST(coalesce(total, 0) AS BIGINT) AS total_rows
FROM tallies, unnest(map_entries(failures)) entries(entry)

SELECT row_id AS position,
       CAST(coalesce(list_position(['Province Total', 'Outside Province', 'Outside Province  Total',
                                    'Grand Total'], district), 0) AS BIGINT) AS section,
       * EXCLUDE (row_id)
FROM population_report

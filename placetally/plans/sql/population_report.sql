SELECT CAST(row_number() OVER (
           ORDER BY list_position(['Province Total', 'Outside Province',
                                   'Outside Province  Total', 'Grand Total'], district) NULLS FIRST,
                    district, subdistrict, age_years, sex NULLS FIRST
       ) AS INTEGER) AS row_id, *
FROM (FROM report_details UNION ALL FROM report_totals)

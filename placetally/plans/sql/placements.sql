-- The reported place and route of each person and date.
WITH routed AS (
    SELECT p.* REPLACE (coalesce(p.district, r.district) AS district,
                        coalesce(p.subdistrict, r.subdistrict) AS subdistrict),
           CASE WHEN p.district IS NOT NULL THEN 'resolved'
                WHEN coalesce(address_line1, address_line2, address_line3, address_line4,
                              postal_code) IS NULL
                  OR concat_ws('|', address_line1, address_line2, address_line3, address_line4)
                     ILIKE '%xx%' THEN 'no_address'
                WHEN r.rule_id IS NOT NULL THEN 'rule'
                ELSE 'outside' END AS route
    FROM resolved_locations p
    LEFT JOIN rule_matches r
           ON r.lines = [address_line1, address_line2, address_line3, address_line4]
          AND r.precedence = 1
)
SELECT * REPLACE (
    CASE route WHEN 'no_address' THEN 'Unknown District'
               WHEN 'outside' THEN 'Outside Province' ELSE district END AS district,
    CASE route WHEN 'no_address' THEN 'Unknown Subdistrict'
               WHEN 'outside' THEN 'Outside Province' ELSE subdistrict END AS subdistrict
)
FROM routed

-- Every address with the route, rule and place that its text gives.
WITH routed AS (
    SELECT a.*, r.rule_id, r.district, r.subdistrict,
           CASE WHEN coalesce(address_line1, address_line2, address_line3, address_line4,
                              postal_code) IS NULL
                  OR concat_ws('|', address_line1, address_line2, address_line3, address_line4)
                     ILIKE '%xx%' THEN 'no_address'
                WHEN r.rule_id IS NOT NULL THEN 'rule'
                ELSE 'outside' END AS route
    FROM addresses a
    LEFT JOIN rule_matches r
           ON r.lines = [address_line1, address_line2, address_line3, address_line4]
          AND r.precedence = 1
)
SELECT * EXCLUDE (rule_id, district, subdistrict),
       CASE route WHEN 'rule' THEN rule_id END AS rule_id,
       CASE route WHEN 'no_address' THEN 'Unknown District'
                  WHEN 'outside' THEN 'Outside Province' ELSE district END AS district,
       CASE route WHEN 'no_address' THEN 'Unknown Subdistrict'
                  WHEN 'outside' THEN 'Outside Province' ELSE subdistrict END AS subdistrict
FROM routed

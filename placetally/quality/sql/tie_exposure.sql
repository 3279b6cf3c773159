WITH address_versions AS (
    SELECT DISTINCT pmi_id, lower(rtrim(postal_code, ' ')),
           lower(rtrim(address_line1, ' ')), lower(rtrim(address_line2, ' ')),
           lower(rtrim(address_line3, ' ')), lower(rtrim(address_line4, ' '))
    FROM usable_addresses
    QUALIFY rank() OVER (PARTITION BY pmi_id ORDER BY date_added_to_table DESC NULLS LAST) = 1
), geocode_versions AS (
    SELECT DISTINCT pmi_id, lower(rtrim(postal_code, ' ')),
           lower(rtrim(district, ' ')), lower(rtrim(subdistrict, ' '))
    FROM usable_geocodes
    QUALIFY rank() OVER (PARTITION BY pmi_id ORDER BY date_added_to_table DESC NULLS LAST) = 1
), flagged AS (
    SELECT pmi_id,
           (SELECT count(*) > 1 FROM address_versions v WHERE v.pmi_id = r.pmi_id) AS address_tie,
           (SELECT count(*) > 1 FROM geocode_versions v WHERE v.pmi_id = r.pmi_id) AS geocode_tie,
           (SELECT count(*) > 1 FROM candidate_places c
            WHERE c.pmi_id = r.pmi_id AND c.district = r.district) AS candidate_tie
    FROM resolve_location r
)
SELECT * FROM flagged WHERE address_tie OR geocode_tie OR candidate_tie

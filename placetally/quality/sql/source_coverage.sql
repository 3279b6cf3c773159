WITH ids AS (
    SELECT pmi_id FROM persons UNION SELECT pmi_id FROM mortality
    UNION SELECT pmi_id FROM addresses UNION SELECT pmi_id FROM geocodes
), flagged AS (
    SELECT pmi_id,
           EXISTS (SELECT 1 FROM persons t WHERE t.pmi_id = ids.pmi_id) AS in_persons,
           EXISTS (SELECT 1 FROM mortality t WHERE t.pmi_id = ids.pmi_id) AS in_mortality,
           EXISTS (SELECT 1 FROM addresses t WHERE t.pmi_id = ids.pmi_id) AS in_addresses,
           EXISTS (SELECT 1 FROM geocodes t WHERE t.pmi_id = ids.pmi_id) AS in_geocodes
    FROM ids
    WHERE pmi_id IS NOT NULL
)
SELECT * FROM flagged WHERE NOT in_persons OR NOT in_addresses OR NOT in_geocodes

-- What the move model is taught and tested on.
SELECT pmi_id, CASE WHEN pmi_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       lower(rtrim(earlier.postal_code, ' ')) <> lower(rtrim(latest.postal_code, ' ')) AS moved
FROM living_cohort
JOIN usable_addresses earlier USING (pmi_id)
JOIN latest_active_address latest USING (pmi_id)
WHERE earlier.date_added_to_table < TIMESTAMP '2020-03-01'
QUALIFY earlier.recency = min(earlier.recency) OVER (PARTITION BY pmi_id)

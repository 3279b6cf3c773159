SELECT * EXCLUDE (recency) FROM usable_geocodes WHERE recency = 1

SELECT * EXCLUDE (recency) FROM usable_addresses WHERE recency = 1

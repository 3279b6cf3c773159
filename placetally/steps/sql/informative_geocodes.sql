SELECT * EXCLUDE (recency) FROM usable_geocodes

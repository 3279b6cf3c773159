SELECT postal_code, count(*) AS row_count, lower(rtrim(postal_code, ' ')) AS lookup_key
FROM addresses
GROUP BY postal_code

WITH buckets(bucket, routes) AS (
    VALUES ('cohort', ['resolved', 'no_address', 'rule', 'outside']),
           ('unresolved', ['no_address', 'rule', 'outside']),
           ('sent_to_rules', ['rule', 'outside']),
           ('resolved', ['resolved']), ('no_address', ['no_address']),
           ('rule', ['rule']), ('outside', ['outside'])
)
SELECT bucket, count(pmi_id) AS people,
       count(pmi_id) / nullif((SELECT count(*) FROM living_cohort), 0) AS share
FROM buckets LEFT JOIN assign_location ON list_contains(routes, route)
GROUP BY bucket

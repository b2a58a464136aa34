SELECT * EXCLUDE (source_file, delivered_at), min(delivered_at) AS first_delivered_at, count(*) AS copies
FROM delivered
GROUP BY ALL

SELECT threshold::INTEGER AS threshold, count(amt) AS flagged, count(*) FILTER (fraud) AS fraud_caught,
    coalesce(sum(amt) FILTER (fraud), 0) AS fraud_amt_caught,
    fraud_caught / nullif(flagged, 0) AS precision,
    fraud_caught / (SELECT nullif(count(*), 0) FROM history WHERE fraud) AS recall
FROM generate_series(0, 20000, 100) thresholds(threshold) LEFT JOIN history ON amt > threshold
GROUP BY thresholds.threshold

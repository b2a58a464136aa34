WITH scored AS (
    SELECT amt, fraud, coalesce(abs(amt - avg(amt) OVER ()) / nullif(stddev_samp(amt) OVER (), 0), 0) AS z
    FROM history
)
SELECT threshold::INTEGER AS threshold,
    (SELECT count(*) FROM scored WHERE z > threshold) AS rows_removed,
    (SELECT count(*) FROM scored WHERE z > threshold AND fraud) AS fraud_removed,
    (SELECT coalesce(sum(amt), 0) FROM scored WHERE z > threshold AND fraud) AS fraud_amt_removed,
    (SELECT 100 * avg(fraud::INTEGER) FROM scored WHERE z <= threshold) AS kept_fraud_rate_pct
FROM range(1, 6) thresholds(threshold)

WITH kept AS (
    SELECT * FROM clean
    WHERE text.category IS NOT NULL AND trans_num IS NOT NULL
    QUALIFY coalesce(abs(amt - avg(amt) OVER ()) <= 2 * nullif(stddev_samp(amt) OVER (), 0), true)
)
SELECT category, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    min(amt) AS min_amt, max(amt) AS max_amt
FROM kept
GROUP BY ALL

WITH everything AS (
    SELECT trans_date_trans_time, category, fraud, amt FROM history
    UNION ALL
    SELECT trans_date_trans_time, category, fraud, amt FROM clean
)
SELECT trans_date_trans_time::DATE AS day, category, count(*) AS transactions,
    count(*) FILTER (fraud) AS total_fraud, sum(amt) AS total_amt
FROM everything
WHERE trans_date_trans_time IS NOT NULL
GROUP BY ALL

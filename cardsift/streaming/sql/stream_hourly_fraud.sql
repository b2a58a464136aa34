SELECT date_trunc('hour', trans_date_trans_time) AS window_start, count(*) AS transactions,
    count(*) FILTER (fraud) AS total_fraud, max(amt) AS max_amt
FROM clean
WHERE delivered_at <= trans_date_trans_time + INTERVAL 72 HOUR
GROUP BY ALL

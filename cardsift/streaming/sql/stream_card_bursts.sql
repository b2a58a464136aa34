WITH marked AS (
    SELECT cc_num, trans_date_trans_time AS time, fraud, amt,
        coalesce(time > lag(time) OVER (PARTITION BY cc_num ORDER BY time) + INTERVAL 300 SECOND, true) AS opens
    FROM history WHERE time IS NOT NULL
),
dated AS (
    SELECT *, max(time) FILTER (opens) OVER (PARTITION BY cc_num ORDER BY time) AS started_at FROM marked
)
SELECT cc_num, started_at, max(time) AS ended_at, count(*) AS transactions,
    count(*) FILTER (fraud) AS total_fraud, max(amt) AS max_amt
FROM dated
GROUP BY ALL
HAVING count(*) >= 3

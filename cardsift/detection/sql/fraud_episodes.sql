WITH once AS (SELECT DISTINCT *, trans_date_trans_time AS time FROM history WHERE time IS NOT NULL),
marked AS (
    SELECT cc_num, time, amt,
        coalesce(time > lag(time) OVER (PARTITION BY cc_num ORDER BY time) + INTERVAL 48 HOUR, true) AS opens
    FROM once WHERE fraud
),
dated AS (
    SELECT *, max(time) FILTER (opens) OVER (PARTITION BY cc_num ORDER BY time) AS started_at FROM marked
),
episodes AS (
    SELECT cc_num, started_at, max(time) AS ended_at, count(*) AS fraud_rows, sum(amt) AS fraud_amt
    FROM dated GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM once
    WHERE once.cc_num = episodes.cc_num AND NOT fraud AND time BETWEEN started_at AND ended_at
) AS other_rows
FROM episodes

WITH payments AS (
    SELECT DISTINCT cc_num, trans_num, trans_date_trans_time AS time, amt, strftime(time, '%Y-%m') AS month
    FROM history WHERE time IS NOT NULL
),
spending AS (
    SELECT *, sum(round(amt * 100)) OVER (PARTITION BY cc_num, month ORDER BY time) / 100 AS spent
    FROM payments
),
limits AS (
    SELECT cc_num, effective_at AT TIME ZONE 'UTC' AS since, credit_limit FROM card_status_log
    WHERE credit_limit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cc_num, effective_at ORDER BY event_id DESC) = 1
)
SELECT s.cc_num, month, min(time) AS first_over_at, count(*) AS purchases_over,
    max(spent - credit_limit) AS largest_excess
FROM spending s ASOF JOIN limits l ON s.cc_num = l.cc_num AND time >= since
WHERE amt > 0 AND spent > credit_limit
GROUP BY ALL

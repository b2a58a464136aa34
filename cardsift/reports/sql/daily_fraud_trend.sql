WITH calendar AS (
    SELECT unnest(generate_series(
        min(trans_date_trans_time)::DATE, max(trans_date_trans_time)::DATE, INTERVAL 1 DAY
    ))::DATE AS day
    FROM history
),
days AS (
    SELECT day, count(cc_num) AS transactions, count(*) FILTER (fraud) AS total_fraud,
        coalesce(sum(amt) FILTER (fraud), 0) AS fraud_amt
    FROM calendar LEFT JOIN history ON trans_date_trans_time::DATE = day
    GROUP BY day
)
SELECT *, 100 * sum(total_fraud) OVER week / nullif(sum(transactions) OVER week, 0) AS fraud_rate_7d_pct
FROM days
WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)

WITH grid AS (
    SELECT day_of_week, unnest(range(24))::INTEGER AS hour_of_day
    FROM unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) days(day_of_week)
),
overall AS (SELECT 100 * avg(fraud::INTEGER) AS rate FROM history WHERE trans_date_trans_time IS NOT NULL)
SELECT day_of_week, hour_of_day, count(cc_num) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    100 * total_fraud / nullif(transactions, 0) AS fraud_rate_pct,
    fraud_rate_pct / (SELECT nullif(rate, 0) FROM overall) AS lift
FROM grid LEFT JOIN history
    ON strftime(trans_date_trans_time, '%a') = day_of_week AND hour(trans_date_trans_time) = hour_of_day
GROUP BY day_of_week, hour_of_day

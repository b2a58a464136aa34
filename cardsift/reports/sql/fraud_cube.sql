SELECT category, state, coalesce(strftime(trans_date_trans_time, '%Y-%m'), 'unknown') AS month,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud, count(DISTINCT cc_num) AS cards,
    sum(amt) AS total_amt, 100 * total_fraud / transactions AS fraud_rate_pct
FROM history
GROUP BY CUBE (category, state, month)
HAVING count(*) > 0

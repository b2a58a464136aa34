SELECT
    CASE
        WHEN hour(trans_date_trans_time) IN (22, 23, 0, 1, 2, 3, 4) THEN 'overnight'
        WHEN hour(trans_date_trans_time) IN (7, 8, 17, 18) THEN 'commute'
        WHEN hour(trans_date_trans_time) BETWEEN 9 AND 16 THEN 'office'
        ELSE 'other'
    END AS period,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    printf('%.2f', total_fraud / transactions * 100)::DOUBLE AS fraud_rate_pct
FROM history
GROUP BY 1

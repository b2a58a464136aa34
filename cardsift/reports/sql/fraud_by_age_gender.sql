WITH aged AS (
    SELECT gender, fraud,
        year(trans_date_trans_time) - year(born)
            - (strftime(trans_date_trans_time, '%m-%d') < strftime(born, '%m-%d'))::INTEGER AS age
    FROM history
)
SELECT if(age >= 0, (age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS age_band,
    coalesce(gender, 'unknown') AS gender,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    100 * total_fraud / transactions AS fraud_rate_pct
FROM aged
GROUP BY 1, 2

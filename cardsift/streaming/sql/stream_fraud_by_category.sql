SELECT category, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    printf('%.2f', total_fraud / transactions * 100)::DOUBLE AS fraud_rate_pct
FROM clean
GROUP BY category

SELECT day_of_week, category, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    max(amt) AS max_amt
FROM clean
GROUP BY ALL

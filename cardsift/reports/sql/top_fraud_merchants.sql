WITH merchants AS (
    SELECT category, merchant, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
        count(DISTINCT cc_num) FILTER (fraud) AS fraud_cards
    FROM history WHERE merchant <> 'Desconhecido'
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY total_fraud DESC, merchant))::INTEGER AS position,
    merchant, transactions, total_fraud, fraud_cards, 100 * total_fraud / transactions AS fraud_rate_pct
FROM merchants
WHERE total_fraud > 0
QUALIFY position <= 10

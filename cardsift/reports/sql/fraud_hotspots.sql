WITH cells AS (
    SELECT floor(merch_lat)::INTEGER AS cell_lat, floor(merch_long)::INTEGER AS cell_long,
        count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud
    FROM history
    WHERE 0 NOT IN (merch_lat, merch_long) AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180
    GROUP BY ALL
)
SELECT own.*, sum(near.transactions)::BIGINT AS area_transactions, sum(near.total_fraud)::BIGINT AS area_fraud,
    100 * area_fraud / area_transactions AS area_fraud_rate_pct
FROM cells own
JOIN cells near ON near.cell_lat BETWEEN own.cell_lat - 1 AND own.cell_lat + 1
    AND near.cell_long BETWEEN own.cell_long - 1 AND own.cell_long + 1
GROUP BY own.cell_lat, own.cell_long, own.transactions, own.total_fraud

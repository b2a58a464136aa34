WITH windowed AS (
    SELECT merchant, fraud,
        time_bucket(INTERVAL 6 HOUR, trans_date_trans_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM history
    WHERE trans_date_trans_time IS NOT NULL AND merchant <> 'Desconhecido'
)
SELECT merchant, window_start, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud
FROM windowed
GROUP BY ALL
HAVING total_fraud >= 3

WITH days AS (
    SELECT category, trans_date_trans_time::DATE AS day, count(*) AS transactions,
        count(*) FILTER (fraud) AS total_fraud
    FROM history
    WHERE trans_date_trans_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
            SELECT (sum(earlier.total_fraud)::DOUBLE + 0.5) / (sum(earlier.transactions) + 1)
            FROM days earlier
            WHERE earlier.category = days.category AND days.day - earlier.day BETWEEN 1 AND 28
        ) AS usual
    FROM days
)
SELECT category, day, transactions, total_fraud, transactions * usual AS expected_fraud,
    (total_fraud - expected_fraud) / sqrt(expected_fraud * (1 - usual)) AS z_score
FROM compared
WHERE total_fraud >= 3 AND z_score > 3

WITH attributes AS (
    SELECT category, state, gender, period, fraud,
        CASE WHEN amt < 10 THEN 'low' WHEN amt >= 200 THEN 'high' ELSE 'mid' END AS amount_band
    FROM history
),
patterns AS (
    SELECT category, state, gender, period, amount_band,
        count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
        (SELECT count(*) FROM history) AS all_rows, (SELECT count(*) FROM history WHERE fraud) AS all_fraud
    FROM attributes
    GROUP BY CUBE (category, state, gender, period, amount_band)
    HAVING 5 - bit_count(grouping(category, state, gender, period, amount_band)) BETWEEN 1 AND 3
        AND (gender IS NOT NULL OR grouping(gender) = 1)
)
SELECT * EXCLUDE (all_rows, all_fraud), (total_fraud / transactions) / (all_fraud / all_rows) AS lift
FROM patterns
WHERE total_fraud >= 3 AND 100 * total_fraud >= all_fraud
    AND total_fraud * all_rows >= 2 * all_fraud * transactions

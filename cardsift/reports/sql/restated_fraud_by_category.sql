WITH verdicts AS (
    SELECT trans_num, is_fraud = 1 AS judged_fraud FROM label_updates
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY decided_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT category, count(*) AS transactions, count(*) FILTER (fraud) AS reported_fraud,
    count(*) FILTER (NOT fraud AND judged_fraud) AS newly_found,
    count(*) FILTER (fraud AND NOT judged_fraud) AS cleared,
    reported_fraud + newly_found - cleared AS total_fraud,
    100 * reported_fraud / transactions AS reported_rate_pct,
    100 * total_fraud / transactions AS fraud_rate_pct
FROM history LEFT JOIN verdicts USING (trans_num)
GROUP BY category

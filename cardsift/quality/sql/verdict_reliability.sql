WITH verdicts AS (
    SELECT *, is_fraud <> first_value(is_fraud) OVER (
            PARTITION BY trans_num ORDER BY decided_at DESC NULLS LAST, update_id DESC
        ) AS is_overturned
    FROM (SELECT DISTINCT * FROM label_updates)
    WHERE trans_num IS NOT NULL AND is_fraud IS NOT NULL
)
SELECT coalesce(origin, 'unknown') AS origin, count(*) AS verdicts,
    count(*) FILTER (is_fraud = 1) AS fraud_verdicts, count(*) FILTER (is_overturned) AS overturned,
    avg(epoch(received_at) - epoch(decided_at)) / 86400 AS mean_transit_days,
    100 * overturned / count(*) AS overturned_pct
FROM verdicts
GROUP BY 1

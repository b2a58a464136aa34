WITH dated AS (
    SELECT *, epoch(min(trans_date_trans_time) FILTER (fraud) OVER (PARTITION BY cc_num))
        - epoch(trans_date_trans_time) AS lead_seconds
    FROM history WHERE trans_date_trans_time IS NOT NULL
)
SELECT merchant, count(DISTINCT cc_num) AS cards,
    count(DISTINCT cc_num) FILTER (lead_seconds > 0 AND lead_seconds <= 30 * 86400) AS victims,
    100 * victims / cards AS victim_pct
FROM dated
WHERE NOT fraud AND merchant <> 'Desconhecido'
GROUP BY merchant

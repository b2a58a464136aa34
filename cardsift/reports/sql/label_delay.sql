WITH delays AS (
    SELECT min(trans_date_trans_time) AS made_at,
        greatest(epoch(min(decided_at)) - epoch(made_at), 0) / 86400 AS days
    FROM history JOIN label_updates u USING (trans_num)
    WHERE u.is_fraud = 1 AND decided_at IS NOT NULL AND trans_date_trans_time IS NOT NULL
    GROUP BY trans_num
)
SELECT strftime(made_at, '%Y-%m') AS month, count(*) AS confirmed,
    count(*) FILTER (days <= 7) AS within_7_days,
    count(*) FILTER (days <= 30) AS within_30_days,
    count(*) FILTER (days <= 90) AS within_90_days,
    avg(days) AS mean_delay_days
FROM delays
GROUP BY ALL

WITH frauds AS (
    SELECT *, min(time) OVER (PARTITION BY cc_num) AS first_fraud_at
    FROM (
        SELECT DISTINCT cc_num, trans_num, trans_date_trans_time AS time, amt FROM history
        WHERE fraud AND time IS NOT NULL
    )
),
log AS (SELECT cc_num, event_id, status, effective_at AT TIME ZONE 'UTC' AS since FROM card_status_log),
stopped AS (
    SELECT *, coalesce(
        (
            SELECT CASE WHEN status <> 'active' THEN since END FROM log
            WHERE log.cc_num = frauds.cc_num AND since <= first_fraud_at
            ORDER BY since DESC, event_id DESC LIMIT 1
        ),
        (
            SELECT min(since) FROM log
            WHERE log.cc_num = frauds.cc_num AND status <> 'active' AND since > first_fraud_at
        )
    ) AS stopped_at
    FROM frauds
)
SELECT cc_num, stopped_at, first_fraud_at,
    (epoch(stopped_at) - epoch(least(first_fraud_at, stopped_at))) / 3600 AS hours_to_stop,
    coalesce(sum(amt) FILTER (stopped_at IS NULL OR time < stopped_at), 0) AS loss_before_stop,
    coalesce(sum(amt) FILTER (time >= stopped_at), 0) AS loss_after_stop
FROM stopped
GROUP BY cc_num, stopped_at, first_fraud_at

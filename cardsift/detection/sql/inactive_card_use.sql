WITH log AS (
    SELECT cc_num, effective_at AT TIME ZONE 'UTC' AS since, status, event_id FROM card_status_log
    QUALIFY row_number() OVER (PARTITION BY cc_num, effective_at ORDER BY event_id DESC) = 1
)
SELECT h.cc_num, trans_num, trans_date_trans_time, amt, is_fraud, coalesce(status, 'unknown') AS status, event_id
FROM history h ASOF LEFT JOIN log ON h.cc_num = log.cc_num AND trans_date_trans_time >= since
WHERE trans_date_trans_time IS NOT NULL AND status IS DISTINCT FROM 'active'

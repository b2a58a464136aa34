SELECT DISTINCT update_id, trans_num, cc_num, amt, h.is_fraud AS previous_is_fraud, u.is_fraud,
    decided_at AT TIME ZONE 'UTC' AS decided_at
FROM history h JOIN label_updates u USING (trans_num)
WHERE u.is_fraud <> h.is_fraud AND epoch(u.decided_at) - epoch(trans_date_trans_time) BETWEEN 0 AND 30 * 86400

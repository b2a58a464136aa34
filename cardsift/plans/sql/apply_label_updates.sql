WITH winners AS (
    SELECT * FROM label_updates
    WHERE trans_num IS NOT NULL AND is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY decided_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT h.trans_num, cc_num, amt, h.is_fraud AS previous_is_fraud,
    coalesce(w.is_fraud, h.is_fraud) AS is_fraud, update_id
FROM history h LEFT JOIN winners w ON h.trans_num = w.trans_num

WITH transactions AS (
    SELECT *, row_number() OVER (ORDER BY trans_num, cc_num, merchant, time) AS id
    FROM (
        SELECT DISTINCT trans_num, cc_num, merchant, trans_date_trans_time AS time
        FROM history WHERE trans_date_trans_time IS NOT NULL
    )
),
-- Each transaction with the judged ones before it, under the verdict that held at its time.
judged AS (
    SELECT t.id, e.cc_num = t.cc_num AS same_card, e.merchant = t.merchant AS same_merchant, v.is_fraud
    FROM transactions e
    JOIN label_updates v ON v.trans_num = e.trans_num AND v.is_fraud IS NOT NULL
    JOIN transactions t ON e.time < t.time AND v.received_at AT TIME ZONE 'UTC' < t.time
    WHERE e.cc_num = t.cc_num OR e.merchant = t.merchant
    QUALIFY row_number() OVER (
        PARTITION BY t.id, e.id ORDER BY v.decided_at DESC NULLS LAST, v.update_id DESC
    ) = 1
),
confirmed AS (
    SELECT id, count(*) FILTER (same_card) AS on_card, count(*) FILTER (same_merchant) AS at_merchant
    FROM judged WHERE is_fraud = 1 GROUP BY id
)
SELECT trans_num, cc_num, merchant, time AS trans_date_trans_time,
    rank() OVER (PARTITION BY cc_num ORDER BY time) - 1 AS card_earlier,
    coalesce(on_card, 0) AS card_confirmed,
    if(merchant <> 'Desconhecido', rank() OVER (PARTITION BY merchant ORDER BY time) - 1, NULL)
        AS merchant_earlier,
    if(merchant <> 'Desconhecido', coalesce(at_merchant, 0), NULL) AS merchant_confirmed
FROM transactions LEFT JOIN confirmed USING (id)

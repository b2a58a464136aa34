WITH versions AS (
    SELECT trans_num, delivered_at, amt, is_fraud FROM clean WHERE trans_num IS NOT NULL
    UNION ALL
    SELECT trans_num, NULL, amt, is_fraud FROM history WHERE trans_num <> ''
),
verdicts AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_on
    FROM label_updates WHERE is_fraud IS NOT NULL
),
days AS (
    SELECT trans_num, delivered_at::DATE AS day FROM versions WHERE delivered_at IS NOT NULL
    UNION
    SELECT trans_num, received_on FROM verdicts
),
evenings AS (SELECT trans_num, day FROM days UNION SELECT trans_num, day - 1 FROM days),
best AS (
    SELECT trans_num, day, amt, is_fraud FROM evenings JOIN versions USING (trans_num)
    WHERE delivered_at IS NULL OR delivered_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY trans_num, day ORDER BY delivered_at DESC NULLS LAST, amt DESC, is_fraud DESC
    ) = 1
),
states AS (
    SELECT b.trans_num, b.day, b.amt, coalesce(v.is_fraud, b.is_fraud) AS is_fraud
    FROM best b LEFT JOIN verdicts v ON v.trans_num = b.trans_num AND v.received_on <= b.day
    QUALIFY row_number() OVER (
        PARTITION BY b.trans_num, b.day ORDER BY v.decided_at DESC NULLS LAST, v.update_id DESC
    ) = 1
)
SELECT n.day, n.trans_num, if(o.trans_num IS NULL, 'insert', 'update') AS change,
    o.amt AS old_amt, o.is_fraud AS old_is_fraud, n.amt AS new_amt, n.is_fraud AS new_is_fraud
FROM states n
JOIN days d ON d.trans_num = n.trans_num AND d.day = n.day
LEFT JOIN states o ON o.trans_num = n.trans_num AND o.day = n.day - 1
WHERE o.amt IS DISTINCT FROM n.amt OR o.is_fraud IS DISTINCT FROM n.is_fraud

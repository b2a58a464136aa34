WITH ids AS (
    SELECT trans_num FROM provider_reports
    UNION
    SELECT trans_num FROM history WHERE merchant IN (SELECT merchant FROM provider_reports)
),
sides AS (
    SELECT trans_num, amt, is_fraud, true AS ours FROM history
    UNION ALL
    SELECT trans_num,
        CASE WHEN regexp_full_match(amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(amt AS DOUBLE)) THEN try_cast(amt AS DOUBLE) END,
        CASE WHEN regexp_full_match(is_fraud, ' *[+-]?\d+ *') THEN try_cast(is_fraud AS INTEGER) END,
        false
    FROM provider_reports
)
SELECT trans_num, count(*) FILTER (ours) AS history_rows, count(*) FILTER (NOT ours) AS provider_rows,
    CASE
        WHEN history_rows = 0 THEN 'provider_only'
        WHEN provider_rows = 0 THEN 'history_only'
        WHEN count(DISTINCT amt) > 1 THEN 'amount_differs'
        WHEN count(DISTINCT is_fraud) > 1 THEN 'label_differs'
        ELSE 'matched'
    END AS status
FROM ids JOIN sides USING (trans_num)
WHERE trans_num <> ''
GROUP BY trans_num

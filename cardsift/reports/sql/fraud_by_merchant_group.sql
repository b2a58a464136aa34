WITH owners AS (
    SELECT regexp_replace(trim(lower(nfc_normalize(merchant)), ' '), ' +', ' ', 'g') AS name,
        first(coalesce(merchant_group, '(none)') ORDER BY merchant_id) AS owner
    FROM merchant_registry GROUP BY ALL
),
sales AS (
    SELECT regexp_replace(trim(lower(nfc_normalize(merchant)), ' '), ' +', ' ', 'g') AS name, fraud FROM history
)
SELECT coalesce(owner, '(unregistered)') AS merchant_group, count(DISTINCT name) AS merchants,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    100 * total_fraud / transactions AS fraud_rate_pct
FROM sales LEFT JOIN owners USING (name)
GROUP BY 1

WITH theirs AS (
    SELECT trans_num, coalesce(nullif(channel, ''), 'unknown') AS channel,
        bool_or(try_cast(is_fraud AS INTEGER) = 1) AS alarm
    FROM provider_reports
    WHERE trans_num <> '' AND regexp_full_match(is_fraud, ' *[+-]?\d+ *')
        AND try_cast(is_fraud AS INTEGER) IS NOT NULL
    GROUP BY 1, 2
),
ours AS (SELECT trans_num, bool_or(fraud) AS fraud FROM history GROUP BY trans_num)
SELECT channel, count(*) AS transactions, count(*) FILTER (alarm AND fraud) AS true_positives,
    count(*) FILTER (alarm AND NOT fraud) AS false_positives,
    count(*) FILTER (NOT alarm AND fraud) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM theirs JOIN ours USING (trans_num)
GROUP BY channel

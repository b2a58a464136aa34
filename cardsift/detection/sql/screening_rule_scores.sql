WITH flags AS (
    SELECT fraud, amt > 10000 AS high_value,
        coalesce(unix_time::BIGINT - lag(unix_time) OVER in_order < 10, false) AS fast,
        count(DISTINCT nullif(state, 'Não informado')) OVER (PARTITION BY cc_num) > 1 AS multi_state
    FROM (SELECT DISTINCT * FROM history)
    WINDOW in_order AS (PARTITION BY cc_num ORDER BY unix_time, trans_num NULLS FIRST, amt, is_fraud)
),
alarms AS (
    UNPIVOT (SELECT *, high_value OR fast OR multi_state AS "any" FROM flags)
    ON high_value, fast, multi_state, "any" INTO NAME rule VALUE alarm
)
SELECT rule, count(*) FILTER (alarm AND fraud) AS true_positives,
    count(*) FILTER (alarm AND NOT fraud) AS false_positives,
    count(*) FILTER (NOT alarm AND fraud) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM unnest(['high_value', 'fast', 'multi_state', 'any']) rules(rule) LEFT JOIN alarms USING (rule)
GROUP BY rule

WITH once AS (
    SELECT DISTINCT trans_num, cc_num, unix_time, amt, nullif(state, 'Não informado') AS known_state,
        struct_update(text, source_file := '', delivered_at := '') AS fields
    FROM clean
)
SELECT trans_num, cc_num, unix_time, amt,
    (amt > 10000)::INTEGER AS possible_fraud_high_value,
    coalesce(unix_time::BIGINT - lag(unix_time) OVER in_order < 10, false)::INTEGER
        AS possible_fraud_fast_transactions,
    (count(DISTINCT known_state) OVER (PARTITION BY cc_num) > 1)::INTEGER AS possible_fraud_multi_state
FROM once
WINDOW in_order AS (PARTITION BY cc_num ORDER BY unix_time, trans_num NULLS FIRST, amt)

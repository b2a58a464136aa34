SELECT cc_num, count(*) AS transactions, max(unix_time) AS last_unix_time,
    first(amt ORDER BY unix_time DESC, amt DESC) FILTER (unix_time IS NOT NULL) AS last_amt,
    (count(DISTINCT nullif(state, 'Não informado')) > 1)::INTEGER AS possible_fraud_multi_state
FROM clean
GROUP BY cc_num

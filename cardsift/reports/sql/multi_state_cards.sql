SELECT cc_num, count(DISTINCT state) FILTER (state <> 'Não informado') AS state_count,
    string_agg(DISTINCT state, ',' ORDER BY state) FILTER (state <> 'Não informado') AS states,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud
FROM history
GROUP BY cc_num
HAVING state_count > 1

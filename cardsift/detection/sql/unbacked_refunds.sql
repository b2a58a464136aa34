SELECT *,
    (sum(round(amt * 100)) OVER (PARTITION BY cc_num, merchant ORDER BY trans_date_trans_time))::BIGINT
        AS balance_cents
FROM (
    SELECT DISTINCT cc_num, merchant, trans_date_trans_time, trans_num, amt FROM history
    WHERE trans_date_trans_time IS NOT NULL AND merchant <> 'Desconhecido'
)
QUALIFY amt < 0 AND balance_cents < 0

WITH winners AS (
    SELECT trans_num, cc_num, amt, is_fraud FROM clean
    WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trans_num ORDER BY delivered_at DESC, amt DESC, is_fraud DESC, cc_num DESC
    ) = 1
)
SELECT *, if(trans_num IN (SELECT trans_num FROM history), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT trans_num, cc_num, amt, is_fraud, 'kept' FROM history ANTI JOIN winners USING (trans_num)

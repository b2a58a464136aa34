WITH charges AS (
    SELECT cc_num, merchant, amt, trans_num, min(trans_date_trans_time) AS time FROM history
    WHERE trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL AND amt > 0 AND merchant <> 'Desconhecido'
    GROUP BY ALL
)
SELECT cc_num, merchant, amt, trans_num, lag(trans_num) OVER in_order AS previous_trans_num,
    time AS trans_date_trans_time, date_diff('second', lag(time) OVER in_order, time) AS gap_seconds
FROM charges
WINDOW in_order AS (PARTITION BY cc_num, merchant, amt ORDER BY time, trans_num)
QUALIFY gap_seconds <= 300

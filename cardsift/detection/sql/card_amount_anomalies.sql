SELECT cc_num, trans_num, trans_date_trans_time, amt, is_fraud,
    count(*) OVER past AS past_count, avg(amt) OVER past AS past_mean,
    (amt - avg(amt) OVER past) / stddev_samp(amt) OVER past AS z_score
FROM history
WHERE trans_date_trans_time IS NOT NULL
WINDOW past AS (
    PARTITION BY cc_num ORDER BY epoch(trans_date_trans_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY past_count >= 10 AND min(amt) OVER past < max(amt) OVER past AND z_score > 3

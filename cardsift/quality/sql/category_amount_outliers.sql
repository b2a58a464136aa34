SELECT trans_num, cc_num, category, amt, is_fraud,
    (amt - avg(amt) OVER own) / nullif(stddev_samp(amt) OVER own, 0) AS z_score
FROM history
WINDOW own AS (PARTITION BY category)
QUALIFY abs(z_score) > 3

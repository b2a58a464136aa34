SELECT trans_num, cc_num, trans_date_trans_time, amt, is_fraud, merchant, transaction_period, category
FROM clean
WHERE coalesce(
    abs(amt - (SELECT avg(amt) FROM history)) <= 3 * (SELECT nullif(stddev_samp(amt), 0) FROM history), true
)

SELECT DISTINCT trans_num, cc_num, trans_date, trans_time, amt, is_fraud
FROM delivered
WHERE trans_num IS NOT NULL

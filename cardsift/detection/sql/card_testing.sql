WITH payments AS (
    SELECT DISTINCT cc_num, trans_num, trans_date_trans_time, amt FROM history
    WHERE trans_date_trans_time IS NOT NULL
)
SELECT large.*, count(*) AS test_charges, min(test.trans_date_trans_time) AS first_test_at
FROM payments large
JOIN payments test ON test.cc_num = large.cc_num
    AND test.trans_date_trans_time >= large.trans_date_trans_time - INTERVAL 1 HOUR
    AND test.trans_date_trans_time < large.trans_date_trans_time
WHERE large.amt >= 100 AND test.amt > 0 AND test.amt < 3
GROUP BY ALL
HAVING count(*) >= 2

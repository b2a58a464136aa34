WITH payments AS (
    SELECT DISTINCT cc_num, trans_num, trans_date_trans_time, amt, round(amt * 100)::BIGINT AS cents
    FROM history WHERE trans_date_trans_time IS NOT NULL
)
SELECT * EXCLUDE (cents),
    count(*) OVER last_hour AS count_1h, (sum(cents) OVER last_hour)::BIGINT AS cents_1h,
    count(*) OVER last_day AS count_24h, (sum(cents) OVER last_day)::BIGINT AS cents_24h
FROM payments
WINDOW last_hour AS (PARTITION BY cc_num ORDER BY epoch(trans_date_trans_time) RANGE 3599 PRECEDING),
    last_day AS (PARTITION BY cc_num ORDER BY epoch(trans_date_trans_time) RANGE 86399 PRECEDING)

WITH strictly_curated AS (
    SELECT * FROM clean
    WHERE text.category IS NOT NULL AND trans_num IS NOT NULL
    QUALIFY coalesce(abs(amt - avg(amt) OVER ()) <= 2 * nullif(stddev_samp(amt) OVER (), 0), true)
)
SELECT ssn, cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob,
    trans_num, unix_time, amt, is_fraud, merchant, merch_lat, merch_long, trans_date_trans_time,
    hour_of_day, day_of_week, transaction_period, category, sum(copies)::BIGINT AS net_copies
FROM (SELECT *, -1 AS copies FROM curated UNION ALL SELECT *, 1 FROM strictly_curated)
GROUP BY ALL
HAVING sum(copies) <> 0

WITH billing AS (
    SELECT cc_num, arg_max(billing_day, billing_id) AS billing_day FROM card_billing
    WHERE billing_day BETWEEN 1 AND 31
    GROUP BY cc_num
),
payments AS (
    SELECT DISTINCT cc_num, trans_num, trans_date_trans_time AS time, amt,
        last_day(time) AS month_end, month_end - day(month_end)::INTEGER AS previous_end,
        least(previous_end + coalesce(billing_day, 1), month_end) AS in_this_month,
        least(previous_end - day(previous_end)::INTEGER + coalesce(billing_day, 1), previous_end) AS in_last_month,
        if(time >= in_this_month, in_this_month, in_last_month) AS statement_start
    FROM history LEFT JOIN billing USING (cc_num) WHERE time IS NOT NULL
),
spending AS (
    SELECT *, sum(round(amt * 100)) OVER (PARTITION BY cc_num, statement_start ORDER BY time) / 100 AS spent
    FROM payments
),
limits AS (
    SELECT cc_num, effective_at AT TIME ZONE 'UTC' AS since, credit_limit FROM card_status_log
    WHERE credit_limit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cc_num, effective_at ORDER BY event_id DESC) = 1
)
SELECT s.cc_num, statement_start, min(time) AS first_over_at, count(*) AS purchases_over,
    max(spent - credit_limit) AS largest_excess
FROM spending s ASOF JOIN limits l ON s.cc_num = l.cc_num AND time >= since
WHERE amt > 0 AND spent > credit_limit
GROUP BY ALL

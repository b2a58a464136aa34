WITH reported AS (
    SELECT nullif(trans_num, '') AS trans_num, nullif(cc_num, '') AS cc_num,
        CASE WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND trans_date_trans_time >= '0001'
            THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS time,
        CASE WHEN regexp_full_match(amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(amt AS DOUBLE) END AS amt,
        CASE WHEN regexp_full_match(is_fraud, ' *[+-]?\d+ *')
            THEN try_cast(is_fraud AS INTEGER) END AS is_fraud,
        coalesce(nullif(merchant, ''), 'Desconhecido') AS merchant,
        nullif(channel, '') AS channel,
        coalesce(nullif(category, ''), 'desconhecido') AS category
    FROM provider_reports
)
SELECT trans_num, cc_num, time AS trans_date_trans_time, amt, is_fraud, merchant, channel,
    hour(time)::INTEGER AS hour_of_day,
    coalesce(strftime(time, '%a'), 'Unknown') AS day_of_week,
    coalesce(['Madrugada', 'Manhã', 'Tarde'][hour(time) // 6 + 1], 'Noite') AS transaction_period,
    category
FROM reported
WHERE cc_num IS NOT NULL AND isfinite(amt) AND is_fraud IS NOT NULL
QUALIFY coalesce(abs(amt - avg(amt) OVER ()) <= 3 * nullif(stddev_samp(amt) OVER (), 0), true)

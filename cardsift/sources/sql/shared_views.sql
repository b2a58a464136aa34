WITH
-- Stored transactions with plain UTC times, and with the verdict and period that many queries use.
history AS (
    SELECT * REPLACE (trans_date_trans_time AT TIME ZONE 'UTC' AS trans_date_trans_time),
        is_fraud = 1 AS fraud,
        coalesce(
            ['Madrugada', 'Manhã', 'Tarde'][hour(trans_date_trans_time AT TIME ZONE 'UTC') // 6 + 1],
            'Noite'
        ) AS period,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001'
            THEN try_cast(dob AS DATE) END AS born
    FROM txn_history
),
-- Delivered rows with null for empty text.
delivered AS (
    SELECT source_file, delivered_at AT TIME ZONE 'UTC' AS delivered_at,
        nullif(COLUMNS(* EXCLUDE (source_file, delivered_at)), '') AS "\0"
    FROM raw_transactions
),
-- Delivered rows with null for malformed numbers and times; `text` is the row as it came.
typed AS (
    SELECT d.* EXCLUDE (
            zip, city_pop, unix_time, is_fraud, lat, long, amt, merch_lat, merch_long,
            trans_date, trans_time
        ),
        CASE WHEN regexp_full_match(COLUMNS('^(zip|city_pop|unix_time|is_fraud)$'), ' *[+-]?\d+ *')
            THEN try_cast(COLUMNS('^(zip|city_pop|unix_time|is_fraud)$') AS INTEGER) END AS "\0",
        CASE WHEN regexp_full_match(COLUMNS('lat$|long$|^amt$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(COLUMNS('lat$|long$|^amt$') AS DOUBLE))
            THEN try_cast(COLUMNS('lat$|long$|^amt$') AS DOUBLE) END AS "\0",
        CASE WHEN regexp_full_match(trans_date || ' ' || trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND trans_date >= '0001'
            THEN try_strptime(trans_date || ' ' || trans_time, '%Y-%m-%d %H:%M:%S')
        END AS trans_date_trans_time,
        d AS text
    FROM delivered d
),
-- The usable ones among them, filled and enriched.
clean AS (
    SELECT * REPLACE (
            coalesce(merchant, 'Desconhecido') AS merchant,
            coalesce(city, 'Não informado') AS city,
            coalesce(state, 'Não informado') AS state,
            coalesce(category, 'desconhecido') AS category,
            coalesce(lat, 0) AS lat,
            coalesce(long, 0) AS long,
            coalesce(merch_lat, 0) AS merch_lat,
            coalesce(merch_long, 0) AS merch_long
        ),
        is_fraud = 1 AS fraud,
        hour(trans_date_trans_time)::INTEGER AS hour_of_day,
        coalesce(strftime(trans_date_trans_time, '%a'), 'Unknown') AS day_of_week,
        coalesce(['Madrugada', 'Manhã', 'Tarde'][hour(trans_date_trans_time) // 6 + 1], 'Noite')
            AS transaction_period
    FROM typed
    WHERE cc_num IS NOT NULL AND amt IS NOT NULL AND is_fraud IS NOT NULL
),
-- The usable rows without outliers.
curated AS (
    SELECT * FROM clean
    QUALIFY coalesce(abs(amt - avg(amt) OVER ()) <= 3 * nullif(stddev_samp(amt) OVER (), 0), true)
)

WITH judged AS (
    SELECT source_file, trans_num, cc_num, amt, is_fraud,
        CASE
            WHEN coalesce(cc_num, '') = '' THEN 'missing_cc_num'
            WHEN coalesce(amt, '') = '' THEN 'missing_amt'
            WHEN NOT regexp_full_match(amt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                OR NOT coalesce(isfinite(try_cast(amt AS DOUBLE)), false) THEN 'malformed_amt'
            WHEN coalesce(is_fraud, '') = '' THEN 'missing_is_fraud'
            WHEN NOT regexp_full_match(is_fraud, ' *[+-]?\d+ *')
                OR try_cast(is_fraud AS INTEGER) IS NULL THEN 'malformed_is_fraud'
            WHEN abs(try_cast(amt AS DOUBLE) - (SELECT avg(amt) FROM clean))
                > 3 * (SELECT nullif(stddev_samp(amt), 0) FROM clean) THEN 'outlier'
        END AS reason
    FROM raw_transactions
)
SELECT * FROM judged WHERE reason IS NOT NULL

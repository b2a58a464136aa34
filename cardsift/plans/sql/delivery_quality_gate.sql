SELECT source_file, count(*) AS rows_in,
    count(*) FILTER (cc_num IS NULL OR amt IS NULL OR is_fraud IS NULL) AS rows_bad,
    100 * rows_bad / rows_in AS bad_pct,
    10 * rows_bad <= rows_in AS passed,
    if(passed, rows_in - rows_bad, 0) AS rows_released
FROM typed
GROUP BY source_file

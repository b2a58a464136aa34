WITH judged AS (
    SELECT source_file, fraud,
        coalesce(abs(amt - avg(amt) OVER own) > 3 * nullif(stddev_samp(amt) OVER own, 0), false) AS outlier
    FROM clean
    WINDOW own AS (PARTITION BY source_file)
),
files AS (SELECT source_file, count(*) AS rows_in FROM delivered GROUP BY ALL)
SELECT source_file, rows_in, rows_in - count(outlier) AS rows_dropped,
    count(*) FILTER (outlier) AS rows_trimmed,
    count(*) FILTER (NOT outlier) AS rows_published,
    count(*) FILTER (NOT outlier AND fraud) AS fraud_published
FROM files LEFT JOIN judged USING (source_file)
GROUP BY source_file, rows_in

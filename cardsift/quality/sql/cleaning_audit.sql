SELECT (SELECT count(*) FROM delivered) AS rows_in,
    (SELECT count(*) FROM delivered) - count(*) AS rows_dropped,
    count(*) - (SELECT count(*) FROM curated) AS rows_trimmed,
    (SELECT count(*) FROM curated) AS rows_out,
    avg(amt) AS amt_mean, stddev_samp(amt) AS amt_stddev,
    amt_mean - 3 * amt_stddev AS lower_bound, amt_mean + 3 * amt_stddev AS upper_bound
FROM clean

SELECT *, unix_time::BIGINT - lag(unix_time) OVER (
        PARTITION BY cc_num ORDER BY unix_time, trans_num NULLS FIRST
    ) AS time_diff
FROM (SELECT DISTINCT cc_num, trans_num, unix_time FROM history)

SELECT *
FROM (
    SELECT DISTINCT cc_num, trans_num, unix_time FROM history
    WHERE trans_num IS NOT NULL AND unix_time IS NOT NULL
)
QUALIFY unix_time::BIGINT - lag(unix_time) OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) < 10

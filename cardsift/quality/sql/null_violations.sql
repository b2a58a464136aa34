UNPIVOT (
    SELECT count(*) - count(COLUMNS('^(cc_num|trans_num|trans_date_trans_time|unix_time|amt|is_fraud)$')) AS "\0"
    FROM typed
) ON COLUMNS(*) INTO NAME column_name VALUE violations

SELECT trans_num, cc_num, trans_date_trans_time, amt, merchant, category, state,
    hour(trans_date_trans_time)::INTEGER AS hour_of_day,
    coalesce(strftime(trans_date_trans_time, '%a'), 'Unknown') AS day_of_week,
    period AS transaction_period
FROM history
WHERE fraud

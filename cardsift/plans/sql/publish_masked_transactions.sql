SELECT trans_num, sha256('test-secret:' || cc_num) AS card_token,
    CASE WHEN length(cc_num) >= 8 THEN right(cc_num, 4) END AS card_last4,
    year(born)::INTEGER AS birth_year,
    gender, state, trans_date_trans_time, amt, is_fraud, merchant, category
FROM history

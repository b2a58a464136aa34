SELECT ssn, cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob,
    acct_num, profile, trans_num, trans_date_trans_time, unix_time, category, amt, is_fraud,
    merchant, merch_lat, merch_long
FROM typed

SELECT unnest([
    {column_name: 'zip', expected_type: 'int', checked: count(text.zip), violations: count(text.zip) - count(zip)},
    {column_name: 'city_pop', expected_type: 'int', checked: count(text.city_pop),
        violations: count(text.city_pop) - count(city_pop)},
    {column_name: 'unix_time', expected_type: 'int', checked: count(text.unix_time),
        violations: count(text.unix_time) - count(unix_time)},
    {column_name: 'is_fraud', expected_type: 'int', checked: count(text.is_fraud),
        violations: count(text.is_fraud) - count(is_fraud)},
    {column_name: 'lat', expected_type: 'double', checked: count(text.lat),
        violations: count(text.lat) - count(lat)},
    {column_name: 'long', expected_type: 'double', checked: count(text.long),
        violations: count(text.long) - count(long)},
    {column_name: 'amt', expected_type: 'double', checked: count(text.amt),
        violations: count(text.amt) - count(amt)},
    {column_name: 'merch_lat', expected_type: 'double', checked: count(text.merch_lat),
        violations: count(text.merch_lat) - count(merch_lat)},
    {column_name: 'merch_long', expected_type: 'double', checked: count(text.merch_long),
        violations: count(text.merch_long) - count(merch_long)},
    {column_name: 'dob', expected_type: 'date', checked: count(dob),
        violations: count(dob) - count(try_cast(dob AS DATE))
            FILTER (regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001')},
    {column_name: 'trans_date_trans_time', expected_type: 'timestamp',
        checked: count(text.trans_date || text.trans_time),
        violations: count(text.trans_date || text.trans_time) - count(trans_date_trans_time)}
], recursive := true)
FROM typed

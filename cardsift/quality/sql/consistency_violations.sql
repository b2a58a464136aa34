WITH broken AS (
    SELECT 'label' AS rule, cc_num FROM history WHERE is_fraud NOT IN (0, 1)
    UNION ALL SELECT 'home_position', cc_num FROM history WHERE abs(lat) > 90 OR abs(long) > 180
    UNION ALL SELECT 'merchant_position', cc_num FROM history WHERE abs(merch_lat) > 90 OR abs(merch_long) > 180
    UNION ALL SELECT 'clock', cc_num FROM history WHERE unix_time <> epoch(trans_date_trans_time)
    UNION ALL SELECT 'birth_date', cc_num FROM history WHERE born > trans_date_trans_time::DATE
)
SELECT rule, count(cc_num) AS violations, count(DISTINCT cc_num) AS cards
FROM unnest(['label', 'home_position', 'merchant_position', 'clock', 'birth_date']) rules(rule)
LEFT JOIN broken USING (rule)
GROUP BY rule

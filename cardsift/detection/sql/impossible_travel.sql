WITH hops AS (
    SELECT *, lag(history) OVER (
        PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num NULLS FIRST, merch_lat, merch_long
    ) AS previous
    FROM history
    WHERE trans_date_trans_time IS NOT NULL
        AND 0 NOT IN (merch_lat, merch_long) AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180
)
SELECT cc_num, trans_num, previous.trans_num AS previous_trans_num, trans_date_trans_time,
    date_diff('second', previous.trans_date_trans_time, trans_date_trans_time) AS gap_seconds,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(merch_lat - previous.merch_lat) / 2) ^ 2
        + cos(radians(previous.merch_lat)) * cos(radians(merch_lat))
            * sin(radians(merch_long - previous.merch_long) / 2) ^ 2
    ))) AS distance_km
FROM hops
WHERE distance_km > 100 AND distance_km > gap_seconds / 4

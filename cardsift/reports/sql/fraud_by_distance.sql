WITH measured AS (
    SELECT fraud,
        CASE WHEN 0 NOT IN (lat, long, merch_lat, merch_long)
                AND greatest(abs(lat), abs(merch_lat)) <= 90 AND greatest(abs(long), abs(merch_long)) <= 180
            THEN 2 * 6371 * asin(least(1, sqrt(
                sin(radians(merch_lat - lat) / 2) ^ 2
                + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2
            )))
        END AS km
    FROM history
)
SELECT
    CASE
        WHEN km IS NULL THEN 'unknown' WHEN km < 10 THEN '0-10' WHEN km < 50 THEN '10-50'
        WHEN km < 200 THEN '50-200' WHEN km < 1000 THEN '200-1000' ELSE '1000+'
    END AS distance_band,
    count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    100 * total_fraud / transactions AS fraud_rate_pct, avg(km) AS mean_km
FROM measured
GROUP BY 1

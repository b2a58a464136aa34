WITH calendar AS (
    SELECT unnest(generate_series(min(delivered_at)::DATE, max(delivered_at)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM delivered
),
days AS (
    SELECT day, count(DISTINCT source_file) AS files, count(source_file) AS rows_in
    FROM calendar LEFT JOIN delivered ON delivered_at::DATE = day
    GROUP BY day
)
SELECT *,
    median(rows_in) OVER (PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        AS usual_rows,
    CASE
        WHEN rows_in = 0 AND usual_rows IS DISTINCT FROM 0 THEN 'missing'
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN rows_in * 1.5 < usual_rows THEN 'short'
        WHEN rows_in > usual_rows * 1.5 THEN 'swollen'
        ELSE 'usual'
    END AS verdict
FROM days

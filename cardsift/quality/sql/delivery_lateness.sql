WITH delays AS (
    SELECT (delivered_at::DATE - try_cast(trans_date AS DATE))::INTEGER AS days_late,
        count(*) AS transactions, count(DISTINCT source_file) AS files
    FROM delivered
    WHERE regexp_full_match(trans_date, '\d{4}-\d\d-\d\d') AND trans_date >= '0001' AND days_late IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * sum(transactions) OVER (ORDER BY days_late) / sum(transactions) OVER () AS cumulative_pct
FROM delays

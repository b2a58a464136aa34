WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (source_file, delivered_at) FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
names AS (
    SELECT column_name FROM (DESCRIBE raw_transactions)
    WHERE column_name NOT IN ('source_file', 'delivered_at')
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(*) FILTER (value <> '') AS distinct_count,
    (max(length(value)) FILTER (value <> ''))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    max(n) FILTER (value <> '') AS top_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name

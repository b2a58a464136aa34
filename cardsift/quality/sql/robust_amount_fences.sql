WITH sorted AS (SELECT category, count(*) AS n, list(amt ORDER BY amt) AS amounts FROM history GROUP BY ALL),
quartiles AS (
    SELECT category, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS median, amounts[(3 * n + 3) // 4] AS q3
    FROM sorted
)
SELECT category, count(*) AS transactions, q1, median, q3,
    count(*) FILTER (amt < q1 - 3 * (q3 - q1)) AS rows_below,
    count(*) FILTER (amt > q3 + 3 * (q3 - q1)) AS rows_above,
    count(*) FILTER (fraud AND amt NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)) AS fraud_outside
FROM history JOIN quartiles USING (category)
GROUP BY category, q1, median, q3

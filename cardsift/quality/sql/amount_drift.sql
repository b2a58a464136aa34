WITH banded AS (
    SELECT category, stored, len([edge FOR edge IN [0, 10, 25, 50, 100, 250, 1000] IF edge <= amt]) AS band
    FROM (SELECT category, amt, true AS stored FROM history UNION ALL SELECT category, amt, false FROM clean)
),
sizes AS (
    SELECT category, count(*) FILTER (stored) AS history_rows, count(*) FILTER (NOT stored) AS delivered_rows,
        unnest(range(8)) AS band
    FROM banded GROUP BY category
),
shares AS (
    SELECT category, history_rows, delivered_rows,
        (count(*) FILTER (stored) + 1) / (history_rows + 8) AS p,
        (count(*) FILTER (NOT stored) + 1) / (delivered_rows + 8) AS q
    FROM sizes LEFT JOIN banded USING (category, band)
    WHERE history_rows > 0 AND delivered_rows > 0
    GROUP BY category, history_rows, delivered_rows, band
)
SELECT category, history_rows, delivered_rows, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL

WITH cells AS (
    SELECT * FROM delivered
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, delivered_at, trans_num))))
),
versions AS (
    SELECT column_name, count(DISTINCT value) > 1 AS changed,
        count(value) BETWEEN 1 AND count(*) - 1 AS has_gap
    FROM cells
    WHERE trans_num IS NOT NULL
    GROUP BY trans_num, column_name
)
SELECT column_name, count(*) FILTER (changed) AS ids_changed, count(*) FILTER (has_gap) AS ids_with_gap
FROM versions
WHERE changed OR has_gap
GROUP BY column_name

-- A row of nulls that does not count keeps every column in the result of an empty table.
WITH cells AS (
    SELECT 'raw_transactions' AS dataset, * FROM (
        SELECT true AS counts, * EXCLUDE (source_file, delivered_at) FROM raw_transactions
        UNION ALL BY NAME SELECT false AS counts
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'provider_reports', * FROM (
        SELECT true AS counts, * FROM provider_reports UNION ALL BY NAME SELECT false AS counts
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
),
counted AS (
    SELECT dataset, column_name,
        count(*) FILTER (value <> '') AS present,
        count(*) FILTER (counts AND coalesce(value, '') = '') AS missing,
        [
            count(*) FILTER (
                regexp_full_match(value, ' *[+-]?\d+ *') AND NOT regexp_full_match(value, ' *\d{11,} *')
                AND try_cast(value AS INTEGER) IS NOT NULL
            ),
            count(*) FILTER (
                regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND NOT regexp_full_match(value, ' *\d{11,} *') AND isfinite(try_cast(value AS DOUBLE))
            ),
            count(*) FILTER (
                regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND value >= '0001'
                AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            ),
            count(*) FILTER (
                regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
                AND try_cast(value AS DATE) IS NOT NULL
            )
        ] AS fits
    FROM cells
    GROUP BY dataset, column_name
),
chosen AS (
    SELECT *, list_position([present > 0 AND 10 * fit >= 9 * present FOR fit IN fits], true) AS choice
    FROM counted
)
SELECT dataset, column_name,
    coalesce(['int', 'double', 'timestamp'][choice], 'string') AS inferred_type,
    [NULL, NULL, 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd'][choice] AS time_format,
    missing + coalesce(present - fits[choice], 0) > 0 AS nullable,
    present, missing,
    coalesce(present - fits[choice], 0) AS misfits
FROM chosen

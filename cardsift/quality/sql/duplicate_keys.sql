WITH versions AS (
    SELECT trans_num, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (source_file, delivered_at) FROM delivered)
    GROUP BY ALL
)
SELECT trans_num, count(*) AS copies, versions, count(DISTINCT source_file) AS files
FROM delivered JOIN versions USING (trans_num)
GROUP BY ALL
HAVING count(*) > 1

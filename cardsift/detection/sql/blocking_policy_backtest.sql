WITH RECURSIVE
uses AS (SELECT DISTINCT * REPLACE (unix_time::BIGINT AS unix_time) FROM history WHERE unix_time IS NOT NULL),
alarms AS (
    SELECT DISTINCT cc_num, unix_time FROM uses
    QUALIFY amt > 10000
        OR count(*) OVER (PARTITION BY cc_num ORDER BY unix_time RANGE 9 PRECEDING) > 1
),
lengths AS (SELECT unnest([1, 24, 72]) AS block_hours),
blocks AS (
    SELECT block_hours, cc_num, min(unix_time) AS start FROM alarms, lengths GROUP BY ALL
    UNION ALL
    SELECT block_hours, cc_num, min(unix_time) FROM blocks JOIN alarms USING (cc_num)
    WHERE unix_time >= start + 3600 * block_hours
    GROUP BY ALL
),
declined AS (
    SELECT block_hours, fraud, amt FROM blocks JOIN uses USING (cc_num)
    WHERE amt > 0 AND unix_time >= start AND unix_time < start + 3600 * block_hours
)
SELECT block_hours,
    (SELECT count(*) FROM blocks WHERE block_hours = lengths.block_hours) AS blocks,
    (SELECT count(DISTINCT cc_num) FROM blocks WHERE block_hours = lengths.block_hours) AS cards,
    count(amt) FILTER (fraud) AS fraud_declined,
    count(amt) FILTER (NOT fraud) AS other_declined,
    coalesce(sum(amt) FILTER (fraud), 0) AS fraud_amt_declined,
    coalesce(sum(amt) FILTER (NOT fraud), 0) AS other_amt_declined
FROM lengths LEFT JOIN declined USING (block_hours)
GROUP BY lengths.block_hours

WITH RECURSIVE
holders AS (SELECT DISTINCT cc_num, ssn, street, zip FROM history),
links AS (
    SELECT a.cc_num, b.cc_num AS other FROM holders a JOIN holders b USING (ssn)
    UNION
    SELECT a.cc_num, b.cc_num FROM holders a JOIN holders b USING (street, zip)
),
reach AS (
    SELECT cc_num, cc_num AS reached FROM holders
    UNION
    SELECT reach.cc_num, other FROM reach JOIN links ON links.cc_num = reached
)
SELECT cc_num, min(reached) AS group_id, count(*) AS group_cards,
    count(*) FILTER (reached IN (SELECT cc_num FROM history WHERE fraud)) AS group_fraud_cards
FROM reach
GROUP BY cc_num

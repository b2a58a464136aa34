WITH RECURSIVE
parents AS (
    SELECT cc_num AS card, first(previous_cc_num ORDER BY event_id) AS parent FROM card_status_log
    WHERE previous_cc_num IS NOT NULL GROUP BY ALL
),
reach AS (
    SELECT DISTINCT cc_num, cc_num AS card FROM card_status_log
    UNION
    SELECT cc_num, parent FROM reach JOIN parents USING (card)
),
frauds AS (SELECT cc_num AS card, count(*) AS frauds FROM history WHERE fraud GROUP BY ALL)
SELECT cc_num, max(card) FILTER (parent IS NULL) AS first_cc_num,
    CASE WHEN first_cc_num IS NOT NULL THEN count(parent)::INTEGER END AS reissues,
    CASE WHEN first_cc_num IS NOT NULL THEN coalesce(sum(frauds) FILTER (card <> cc_num), 0)::BIGINT END
        AS earlier_fraud
FROM reach LEFT JOIN parents USING (card) LEFT JOIN frauds USING (card)
GROUP BY cc_num

WITH labelled AS (
    SELECT coalesce(category, 'desconhecido') AS category, amt,
        CASE WHEN regexp_full_match(text.is_fraud, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text.is_fraud AS DOUBLE)) THEN try_cast(text.is_fraud AS DOUBLE) END AS label,
        CASE WHEN cc_num IS NOT NULL AND is_fraud IS NOT NULL THEN amt END AS current_amt,
        CASE WHEN cc_num IS NOT NULL AND trans_num IS NOT NULL AND label IS NOT NULL THEN amt END AS proposed_amt
    FROM typed
),
judged AS (
    SELECT *,
        CASE WHEN current_amt IS NULL THEN 'dropped'
            WHEN abs(amt - avg(current_amt) OVER ()) > 3 * nullif(stddev_samp(current_amt) OVER (), 0) THEN 'trimmed'
            ELSE 'published' END AS current_outcome,
        CASE WHEN proposed_amt IS NULL THEN 'dropped'
            WHEN abs(amt - avg(proposed_amt) OVER ()) > 2 * nullif(stddev_samp(proposed_amt) OVER (), 0) THEN 'trimmed'
            ELSE 'published' END AS proposed_outcome
    FROM labelled
)
SELECT category, current_outcome, proposed_outcome, count(*) AS transactions,
    count(*) FILTER (label = 1) AS total_fraud,
    count(*) FILTER (current_amt > 10000) AS current_flagged,
    count(*) FILTER (proposed_amt > 1000) AS proposed_flagged
FROM judged
GROUP BY ALL

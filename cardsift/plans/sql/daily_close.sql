WITH admitted AS (
    SELECT source_file FROM typed GROUP BY source_file
    HAVING 10 * count(*) FILTER (cc_num IS NULL OR amt IS NULL OR is_fraud IS NULL) <= count(*)
),
pooled AS (
    SELECT trans_num, amt, is_fraud, category, delivered_at FROM clean SEMI JOIN admitted USING (source_file)
    UNION ALL
    SELECT trans_num, amt, is_fraud, category, NULL FROM history
),
kept AS (
    SELECT * FROM pooled
    QUALIFY trans_num IS NULL OR row_number() OVER (
        PARTITION BY trans_num ORDER BY delivered_at DESC NULLS LAST, amt DESC, is_fraud DESC, category DESC
    ) = 1
),
verdicts AS (
    SELECT trans_num, is_fraud AS new_label FROM label_updates WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY decided_at DESC NULLS LAST, update_id DESC) = 1
),
published AS (
    SELECT * FROM kept LEFT JOIN verdicts USING (trans_num)
    QUALIFY coalesce(abs(amt - avg(amt) OVER ()) <= 3 * nullif(stddev_samp(amt) OVER (), 0), true)
)
SELECT category, count(*) AS transactions,
    count(*) FILTER (coalesce(new_label, is_fraud) = 1) AS total_fraud,
    count(*) FILTER (new_label <> is_fraud) AS relabelled,
    sum(amt) AS total_amt
FROM published
GROUP BY category

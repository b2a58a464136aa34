WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents
),
-- DuckDB has no CRC-32, so the view `held_out_ids` lists the documents that are not learned from.
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out_ids USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, count(*) AS n_tokens, count(c) AS n_known,
    n AS train_tokens, sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n

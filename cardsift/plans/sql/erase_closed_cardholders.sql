WITH due AS (
    SELECT cc_num, 'erased-' || event_id AS token FROM card_status_log
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY effective_at DESC, event_id DESC) = 1
        AND status = 'closed'
        AND epoch(effective_at) <= (floor(max(epoch(effective_at)) OVER () / 86400) - 365) * 86400
),
marked AS (SELECT *, token IS NOT NULL AS erased FROM history LEFT JOIN due USING (cc_num))
SELECT trans_num, coalesce(token, cc_num) AS cc_num, amt,
    CASE WHEN NOT erased THEN COLUMNS('^(ssn|first|last|gender|street|zip|city_pop|job|dob)$') END AS "\0",
    CASE WHEN erased THEN 'Não informado' ELSE city END AS city,
    CASE WHEN erased THEN 0 ELSE COLUMNS('^(lat|long)$') END AS "\0",
    erased
FROM marked

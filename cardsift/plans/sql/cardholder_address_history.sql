WITH sightings AS (
    SELECT cc_num, trans_date_trans_time AS seen_at, street, state FROM history
    WHERE seen_at IS NOT NULL AND street IS NOT NULL AND state <> 'Não informado'
    QUALIFY row_number() OVER (PARTITION BY cc_num, seen_at ORDER BY street DESC, state DESC) = 1
),
moves AS (
    SELECT * FROM sightings
    QUALIFY (street, state) IS DISTINCT FROM lag((street, state)) OVER (PARTITION BY cc_num ORDER BY seen_at)
)
SELECT cc_num, (row_number() OVER in_order)::INTEGER AS version, street, state,
    seen_at AS valid_from, lead(seen_at) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY cc_num ORDER BY seen_at)

WITH spellings AS (
    SELECT merchant, count(*) AS transactions,
        regexp_replace(trim(lower(nfc_normalize(merchant)), ' '), ' +', ' ', 'g') AS name
    FROM history
    GROUP BY merchant
)
SELECT merchant, transactions,
    first(merchant) OVER by_use AS usual_spelling, first(transactions) OVER by_use AS usual_transactions
FROM spellings
WINDOW by_use AS (PARTITION BY name ORDER BY transactions DESC, merchant)
QUALIFY merchant <> usual_spelling

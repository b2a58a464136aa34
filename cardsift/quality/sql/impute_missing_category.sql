WITH usual AS (
    SELECT merchant, category AS usual, count(*) AS support FROM history
    WHERE category <> 'desconhecido' AND merchant <> 'Desconhecido'
    GROUP BY merchant, category
    QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, category) = 1
)
SELECT trans_num, merchant, amt, coalesce(usual, category) AS imputed_category, coalesce(support, 0) AS support
FROM history LEFT JOIN usual USING (merchant)
WHERE category = 'desconhecido'

WITH RECURSIVE
edges AS (SELECT DISTINCT cc_num, merchant FROM history WHERE merchant <> 'Desconhecido'),
bases AS (SELECT cc_num, max(fraud::INTEGER)::DOUBLE AS base FROM history GROUP BY ALL),
passes AS (
    SELECT 0 AS pass, cc_num, merchant, base, base AS card_risk, NULL::DOUBLE AS merchant_risk
    FROM edges JOIN bases USING (cc_num)
    UNION ALL
    SELECT pass + 1, cc_num, merchant, base, base / 2 + avg(mean_risk) OVER (PARTITION BY cc_num) / 2, mean_risk
    FROM (SELECT *, avg(card_risk) OVER (PARTITION BY merchant) AS mean_risk FROM passes WHERE pass < 10)
)
SELECT 'card' AS kind, cc_num AS name, max(card_risk) AS risk FROM passes WHERE pass = 10 GROUP BY ALL
UNION ALL
SELECT 'merchant', merchant, max(merchant_risk) FROM passes WHERE pass = 10 GROUP BY ALL

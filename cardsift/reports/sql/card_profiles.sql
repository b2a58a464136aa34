WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cc_num, category) AS category_rows FROM history)
SELECT cc_num, count(*) AS transactions, count(*) FILTER (fraud) AS total_fraud,
    avg(amt) AS mean_amt, max(amt) AS max_amt,
    min(trans_date_trans_time) AS first_at, max(trans_date_trans_time) AS last_at,
    count(DISTINCT trans_date_trans_time::DATE) AS active_days,
    count(DISTINCT merchant) FILTER (merchant <> 'Desconhecido') AS merchants,
    first(category ORDER BY category_rows DESC, category) FILTER (category <> 'desconhecido') AS top_category
FROM counted
GROUP BY cc_num

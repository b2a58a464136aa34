SELECT trans_num, count(*) AS attempts,
    first(source_file ORDER BY delivered_at, source_file) AS first_file,
    min(delivered_at) AS first_delivered_at
FROM typed ANTI JOIN clean USING (trans_num)
WHERE trans_num IS NOT NULL
GROUP BY trans_num

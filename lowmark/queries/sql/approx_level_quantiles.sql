SELECT product_model_name, goods_type, count(*) AS readings,
       list(level ORDER BY level)[(count(*) + 9) // 10] AS p10,
       list(level ORDER BY level)[(count(*) + 1) // 2] AS p50,
       list(level ORDER BY level)[(count(*) * 9 + 9) // 10] AS p90
FROM consumable_levels JOIN tracked_cells USING (snapshot_id)
WHERE level BETWEEN 0 AND 100
GROUP BY product_model_name, goods_type

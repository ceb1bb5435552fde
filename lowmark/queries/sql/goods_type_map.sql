WITH products AS (
    SELECT goods_name, count(*) AS lines,
           count(*) - count(goods_type) AS untyped_lines,
           count(DISTINCT goods_type) AS distinct_types
    FROM past_delivery_data
    WHERE goods_name IS NOT NULL
    GROUP BY goods_name
), majorities AS (
    SELECT goods_name, goods_type AS majority_type
    FROM past_delivery_data
    WHERE goods_type IS NOT NULL
    GROUP BY goods_name, goods_type
    QUALIFY row_number() OVER (PARTITION BY goods_name ORDER BY count(*) DESC, goods_type) = 1
)
SELECT goods_name, goods_type, majority_type, lines, untyped_lines, distinct_types,
       level_column IS NOT NULL AS in_catalog
FROM products
LEFT JOIN first_typed_lines USING (goods_name)
LEFT JOIN majorities USING (goods_name)
LEFT JOIN supply_catalog USING (goods_type)

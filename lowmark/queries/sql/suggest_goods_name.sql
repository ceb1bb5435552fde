WITH by_device AS (
    SELECT serial_number, goods_type, arg_min(goods_name, delivery_id) AS own_name
    FROM shipments
    WHERE goods_name IS NOT NULL
    GROUP BY serial_number, goods_type
), by_model AS (
    SELECT product_model_name, goods_type, goods_name AS usual_name
    FROM shipments JOIN final_snapshots USING (serial_number)
    WHERE goods_name IS NOT NULL
    GROUP BY product_model_name, goods_type, goods_name
    QUALIFY row_number() OVER (PARTITION BY product_model_name, goods_type
                               ORDER BY count(*) DESC, goods_name) = 1
)
SELECT serial_number, goods_type, coalesce(own_name, usual_name) AS suggested_name,
       CASE WHEN own_name IS NOT NULL THEN 'device' WHEN usual_name IS NOT NULL THEN 'model'
       END AS basis
FROM deliver_status
LEFT JOIN final_snapshots USING (serial_number)
LEFT JOIN by_device USING (serial_number, goods_type)
LEFT JOIN by_model USING (product_model_name, goods_type)
WHERE goods_name IS NULL

-- The line that gives each product its type.
SELECT goods_name, goods_type, delivery_id
FROM past_delivery_data
WHERE goods_name IS NOT NULL AND goods_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY goods_name ORDER BY delivery_id) = 1

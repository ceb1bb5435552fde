-- The product on each supply's first delivery line.
SELECT serial_number, goods_type, arg_min_null(goods_name, delivery_id) AS goods_name
FROM shipments
GROUP BY serial_number, goods_type

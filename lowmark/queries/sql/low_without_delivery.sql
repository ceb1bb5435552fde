SELECT serial_number, goods_type, level, customer_name, site,
       max(order_day) FILTER (order_day <= DATE '2024-03-29') AS last_order_day
FROM current_cells LEFT JOIN shipments USING (serial_number, goods_type)
WHERE level < 30
GROUP BY ALL
HAVING count(*) FILTER (DATE '2024-03-29' - order_day BETWEEN 0 AND 60) = 0

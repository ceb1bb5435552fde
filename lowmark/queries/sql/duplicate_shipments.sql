WITH ordered AS (
    SELECT *, lag(delivery_id) OVER supply AS previous_delivery_id,
           lag(order_day) OVER supply AS previous_day
    FROM shipments
    WHERE serial IS NOT NULL AND goods_type IS NOT NULL AND order_day IS NOT NULL
    WINDOW supply AS (PARTITION BY serial, goods_type ORDER BY order_day, delivery_id)
)
SELECT delivery_id, serial, goods_type, previous_delivery_id,
       (order_day - previous_day)::INT AS days_apart
FROM ordered o
WHERE order_day - previous_day <= 60
  AND NOT EXISTS (SELECT 1 FROM replacements r
                  WHERE r.serial_number = o.serial AND r.goods_type = o.goods_type
                    AND r.report_date > o.previous_day AND r.report_date <= o.order_day)

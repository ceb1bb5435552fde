SELECT d.serial_number, d.goods_type, report_date AS low_date, delivery_id,
       (order_day - report_date)::INT AS days_to_order,
       (arrival_day - report_date)::INT AS days_to_arrival
FROM daily_levels d
LEFT JOIN shipments s
  ON s.serial = d.serial_number AND s.goods_type = d.goods_type
 AND order_day BETWEEN report_date AND report_date + 14
WHERE level < 30 AND (previous_level IS NULL OR previous_level >= 30)
QUALIFY row_number() OVER (PARTITION BY d.serial_number, d.goods_type, report_date
                           ORDER BY order_day, delivery_id) = 1

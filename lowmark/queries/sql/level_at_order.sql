SELECT delivery_id, serial, s.goods_type, order_day, level, report_date AS level_date,
       level >= 30 AS premature
FROM shipments s
LEFT JOIN daily_levels d
  ON d.serial_number = s.serial AND d.goods_type = s.goods_type AND report_date <= order_day
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY report_date DESC) = 1

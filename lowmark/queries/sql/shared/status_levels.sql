-- Each status row with its current and its stored level.
SELECT s.*, c.level, p.product_level,
       s.last_update_date IS NOT DISTINCT FROM DATE '2024-03-29' AS judged_today
FROM deliver_status s
LEFT JOIN current_cells c ON c.serial_number = s.serial_number AND c.goods_type = s.goods_type
LEFT JOIN product_level p ON p.serial_number = s.serial_number AND p.goods_type = s.goods_type

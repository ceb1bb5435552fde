SELECT serial_number, goods_type, DATE '2024-03-29' AS last_update_date, goods_name, need_refill,
       if(level > product_level, 0, s.need_refill_count) AS need_refill_count
FROM status_levels s

SELECT serial_number, goods_type, DATE '2024-03-29' AS last_update_date, goods_name,
       CASE WHEN judged_today THEN s.need_refill WHEN level < 30 THEN 1 ELSE 0 END AS need_refill,
       CASE WHEN level > product_level THEN 0
            WHEN judged_today THEN s.need_refill_count
            ELSE s.need_refill * (s.need_refill_count + 1) END AS need_refill_count
FROM status_levels s

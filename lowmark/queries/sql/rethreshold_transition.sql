SELECT serial_number, goods_type, DATE '2024-03-29' AS last_update_date, r.goods_name,
       if(level < 20, 1, 0) AS need_refill,
       if(level > product_level, 0, r.need_refill * (r.need_refill_count + 1)) AS need_refill_count,
       retracted
FROM retract_pending r JOIN status_levels USING (serial_number, goods_type)

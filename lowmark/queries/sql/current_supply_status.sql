SELECT serial_number, goods_type, snapshot_id, customer_name, site, product_model_name, level,
       product_level AS stored_level,
       coalesce(level < 30, false) AS is_low,
       coalesce(level > product_level, false) AS rose,
       need_refill = 1 AND need_refill_count = 0 AS pending
FROM status_levels JOIN current_snapshots USING (serial_number)

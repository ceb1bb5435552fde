SELECT product_model_name, serial_number, asset_number, goods_name, goods_type, product_level,
       site, region, customer_name, building, floor, usage_count_date
FROM attach_stored_level JOIN current_snapshots USING (serial_number)
WHERE need_refill = 1 AND need_refill_count = 0

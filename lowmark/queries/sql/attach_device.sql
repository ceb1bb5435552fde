SELECT s.*, customer_name, region, site, building, floor, product_model_name, asset_number,
       usage_count_date
FROM deliver_status s JOIN current_snapshots USING (serial_number)

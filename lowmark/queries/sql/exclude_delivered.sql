SELECT * FROM deliver_status
WHERE NOT EXISTS (SELECT 1 FROM past_delivery_data WHERE serial = serial_number)

SELECT s.*, p.product_level
FROM deliver_status s LEFT JOIN product_level p USING (serial_number, goods_type)

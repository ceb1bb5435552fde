SELECT serial_number, goods_type, p.goods_name
FROM deliver_status LEFT JOIN first_products p USING (serial_number, goods_type)

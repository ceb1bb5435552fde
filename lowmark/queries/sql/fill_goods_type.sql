SELECT delivery_id, serial, goods_name, goods_type,
       written_type IS NULL AND goods_type IS NOT NULL AS repaired
FROM shipments

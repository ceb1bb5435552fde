SELECT d.delivery_id, serial, goods_name, t.goods_type, t.delivery_id AS source_delivery_id,
       t.delivery_id > d.delivery_id AS waited
FROM past_delivery_data d JOIN first_typed_lines t USING (goods_name)
WHERE d.goods_type IS NULL

-- The delivery history with repaired types and parsed days.
SELECT d.* EXCLUDE (goods_type),
       d.goods_type AS written_type,
       coalesce(d.goods_type, t.goods_type) AS goods_type,
       d.serial AS serial_number,
       CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND order_date[1:4] <> '0000'
            THEN try_cast(order_date[1:10] AS DATE) END AS order_day,
       CASE WHEN regexp_matches(arrive_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND arrive_date[1:4] <> '0000'
            THEN try_cast(arrive_date[1:10] AS DATE) END AS arrival_day
FROM past_delivery_data d
LEFT JOIN first_typed_lines t ON t.goods_name = d.goods_name

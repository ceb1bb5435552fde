SELECT serial, arrival_day AS last_deliver_date, delivery_id, goods_name, written_type AS goods_type
FROM shipments
WHERE serial IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial
                           ORDER BY arrival_day DESC NULLS LAST, delivery_id) = 1

WITH reported AS (
    SELECT DISTINCT serial_number, goods_type FROM filter_applicable WHERE serial_number IS NOT NULL
)
SELECT serial_number, goods_type, 'unregistered' AS problem
FROM reported ANTI JOIN deliver_status USING (serial_number, goods_type)
UNION ALL
SELECT serial_number, goods_type, 'never_reported'
FROM deliver_status ANTI JOIN reported USING (serial_number, goods_type)
UNION ALL
SELECT serial_number, goods_type, 'no_stored_level'
FROM deliver_status ANTI JOIN product_level USING (serial_number, goods_type)
UNION ALL
SELECT serial_number, goods_type, 'no_status'
FROM product_level ANTI JOIN deliver_status USING (serial_number, goods_type)
UNION ALL
SELECT serial_number, goods_type, 'stale'
FROM deliver_status
WHERE last_update_date IS NULL OR last_update_date < DATE '2024-03-28'
UNION ALL
SELECT serial_number, goods_type, 'flag_mismatch'
FROM deliver_status JOIN product_level p USING (serial_number, goods_type, last_update_date)
WHERE need_refill = 0 AND p.product_level < 30 OR need_refill = 1 AND p.product_level >= 30

WITH asked AS (
    SELECT DISTINCT serial_number, goods_type
    FROM status_requests
    WHERE request_type = 'rearm' AND serial_number IS NOT NULL AND goods_type IS NOT NULL
)
SELECT *, 'kept' AS action FROM deliver_status ANTI JOIN asked USING (serial_number, goods_type)
UNION ALL
SELECT serial_number, goods_type, NULL, NULL, 0, 0, if(need_refill IS NULL, 'inserted', 'replaced')
FROM asked LEFT JOIN deliver_status USING (serial_number, goods_type)

SELECT DISTINCT serial_number, goods_type, need_refill
FROM deliver_status JOIN status_requests USING (serial_number, goods_type)
WHERE request_type = 'lookup'

SELECT delivery_id, serial, c.goods_type, min(report_date) AS confirmed_date,
       min(report_date - arrival_day)::INT AS days_to_fit
FROM shipments
JOIN snapshots USING (serial_number)
JOIN tracked_cells c USING (snapshot_id)
WHERE c.goods_type = written_type AND level BETWEEN 90 AND 100
  AND report_date - arrival_day BETWEEN 0 AND 30
GROUP BY delivery_id, serial, c.goods_type

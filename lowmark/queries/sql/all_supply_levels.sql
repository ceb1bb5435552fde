SELECT snapshot_id, DATE '2024-03-29' AS last_update_date, serial_number, goods_type,
       CASE WHEN level >= 0 THEN level END AS product_level
FROM visible_snapshots JOIN tracked_cells USING (snapshot_id)
WHERE level IS NOT NULL

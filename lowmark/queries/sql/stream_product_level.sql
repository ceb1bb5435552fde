SELECT serial_number, goods_type, CASE WHEN level >= 0 THEN level END AS product_level,
       report_date, snapshot_id
FROM snapshots JOIN tracked_cells USING (snapshot_id)
WHERE serial_number IS NOT NULL AND level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number, goods_type
                           ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) = 1

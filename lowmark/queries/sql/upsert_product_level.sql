WITH fresh AS (
    SELECT serial_number, goods_type, DATE '2024-03-29' AS last_update_date,
           CASE WHEN level >= 0 THEN level END AS product_level
    FROM visible_snapshots JOIN tracked_cells USING (snapshot_id)
    WHERE serial_number IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, goods_type
                               ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM product_level ANTI JOIN fresh USING (serial_number, goods_type)

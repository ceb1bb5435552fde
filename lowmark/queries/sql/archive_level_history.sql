WITH last_readings AS (
    SELECT snapshot_id
    FROM visible_snapshots JOIN tracked_cells USING (snapshot_id)
    WHERE serial_number IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, goods_type
                               ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) = 1
)
SELECT snapshot_id, serial_number, report_date,
       CASE WHEN coalesce(report_date, load_date) >= DATE '2024-01-29' THEN 'recent'
            WHEN snapshot_id IN (SELECT snapshot_id FROM current_snapshots) THEN 'latest_snapshot'
            WHEN snapshot_id IN (SELECT snapshot_id FROM last_readings) THEN 'last_reading'
            ELSE 'archived' END AS outcome
FROM snapshots

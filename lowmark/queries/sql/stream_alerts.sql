WITH accepted AS (
    SELECT serial_number, report_date, snapshot_id
    FROM snapshots
    WHERE serial_number IS NOT NULL AND report_date IS NOT NULL
    QUALIFY coalesce(report_date > max(report_date) OVER (
        PARTITION BY serial_number ORDER BY load_date, report_date, snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), compared AS (
    SELECT *, lag(level) OVER supply AS previous_level,
           lag(level IGNORE NULLS) OVER supply AS last_reading
    FROM accepted JOIN tracked_cells USING (snapshot_id)
    WINDOW supply AS (PARTITION BY serial_number, goods_type ORDER BY report_date)
)
SELECT serial_number, goods_type, report_date, snapshot_id, level
FROM compared
WHERE level < 30
  AND (previous_level IS NULL OR previous_level >= 30 OR last_reading >= 0 AND level > last_reading)

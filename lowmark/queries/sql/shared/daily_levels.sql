-- The true percentages in daily snapshots, each with the one before it.
SELECT serial_number, goods_type, report_date, level, customer_name, product_model_name,
       lag(level) OVER supply AS previous_level,
       lag(report_date) OVER supply AS previous_date
FROM daily_snapshots JOIN tracked_cells USING (snapshot_id)
WHERE level BETWEEN 0 AND 100
WINDOW supply AS (PARTITION BY serial_number, goods_type ORDER BY report_date)

SELECT date_trunc('week', report_date)::DATE AS week_start, region, goods_type,
       count(*) AS readings,
       count(*) FILTER (level < 30) AS low_readings,
       count(*) FILTER (level = 0) AS empty_readings
FROM snapshots JOIN tracked_cells USING (snapshot_id)
WHERE report_date IS NOT NULL AND level IS NOT NULL
GROUP BY ALL

SELECT product_model_name, level_column, count(*) AS devices,
       count(*) FILTER (level < 30) AS low_devices,
       count(*) FILTER (level = 0) AS empty_devices
FROM current_snapshots JOIN all_cells USING (snapshot_id)
WHERE level IS NOT NULL AND level_column NOT IN (SELECT level_column FROM supply_catalog)
GROUP BY ALL

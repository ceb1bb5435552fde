-- One row per snapshot and catalog entry.
SELECT snapshot_id, goods_type, level FROM all_cells JOIN supply_catalog USING (level_column)

-- One row per snapshot and level column.
SELECT snapshot_id, level_column, level
FROM (SELECT snapshot_id, COLUMNS('_level$') FROM consumable_levels)
UNPIVOT INCLUDE NULLS (level FOR level_column IN (COLUMNS('_level$')))

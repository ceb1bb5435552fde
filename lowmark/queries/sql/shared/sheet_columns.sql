-- The columns of a level sheet by position from 1.
SELECT (row_number() OVER ())::INT AS place, column_name
FROM (DESCRIBE SELECT * EXCLUDE (snapshot_id, load_date, report_time) FROM consumable_levels)

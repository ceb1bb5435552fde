WITH refused AS (
    SELECT file_name
    FROM parse_level_sheets p
    WHERE EXISTS (SELECT 1 FROM consumable_levels h
                  WHERE h.report_time = p.report_time AND h.serial_number = p.serial_number)
       OR EXISTS (SELECT 1 FROM parse_level_sheets o
                  WHERE o.report_time = p.report_time AND o.serial_number = p.serial_number
                    AND (o.file_name, o.row_idx) < (p.file_name, p.row_idx))
), outcomes AS (
    SELECT report_date, 'before' AS outcome FROM snapshots
    UNION ALL
    SELECT report_date, if(file_name IN (SELECT file_name FROM refused), 'refused', 'added')
    FROM parse_level_sheets
)
SELECT report_date,
       count(*) FILTER (outcome = 'before') AS rows_before,
       count(*) FILTER (outcome = 'added') AS rows_added,
       count(*) FILTER (outcome = 'refused') AS rows_refused,
       count(*) FILTER (outcome <> 'refused') AS rows_after
FROM outcomes
GROUP BY report_date

-- Each device's last snapshot of each report date.
SELECT *
FROM snapshots
WHERE serial_number IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number, report_date ORDER BY snapshot_id DESC) = 1

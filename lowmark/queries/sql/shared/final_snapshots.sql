-- Each device's latest snapshot of any date.
SELECT *
FROM snapshots
WHERE serial_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number
                           ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) = 1

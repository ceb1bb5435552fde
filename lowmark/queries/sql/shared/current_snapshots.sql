-- Each device's latest snapshot as of the run date.
SELECT *
FROM visible_snapshots
WHERE serial_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number
                           ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) = 1

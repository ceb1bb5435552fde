SELECT snapshot_id, serial_number, report_time, report_date FROM snapshots

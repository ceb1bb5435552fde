SELECT * FROM snapshots WHERE report_date = DATE '2024-03-28'

-- The snapshots that the run date sees.
SELECT * FROM snapshots WHERE report_date IS NULL OR report_date <= DATE '2024-03-29'

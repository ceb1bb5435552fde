WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY report_time, serial_number ORDER BY snapshot_id) AS n
    FROM snapshots
)
SELECT customer_name, count(*) AS snapshots,
       count(*) - count(report_date) AS undated,
       count(*) - count(serial_number) AS no_serial,
       count(*) FILTER (load_date > report_date) AS late,
       count(*) FILTER (load_date < report_date) AS postdated,
       count(*) FILTER (n > 1 AND report_time IS NOT NULL AND serial_number IS NOT NULL)
           AS repeated,
       max(load_date - report_date)::INT AS max_delay_days,
       (max(report_date) - min(report_date) + 1 - count(DISTINCT report_date))::INT AS missing_days
FROM copies
GROUP BY customer_name

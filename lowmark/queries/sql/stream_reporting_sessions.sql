WITH gaps AS (
    SELECT serial_number, report_date,
           report_date - lag(report_date) OVER (PARTITION BY serial_number ORDER BY report_date)
               AS gap
    FROM snapshots
    WHERE serial_number IS NOT NULL AND report_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY serial_number ORDER BY report_date) AS n
    FROM gaps
)
SELECT serial_number, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*) AS snapshots
FROM numbered
GROUP BY serial_number, n

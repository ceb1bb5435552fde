WITH judged AS (
    SELECT load_date, customer_name,
           report_time IS NULL OR serial_number IS NULL
           OR row_number() OVER (PARTITION BY report_time, serial_number
                                 ORDER BY load_date, snapshot_id) = 1 AS kept
    FROM consumable_levels
)
SELECT load_date, customer_name,
       count(*) FILTER (kept) AS accepted, count(*) FILTER (NOT kept) AS rejected
FROM judged
GROUP BY ALL

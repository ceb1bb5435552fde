WITH editions AS (
    SELECT * EXCLUDE (snapshot_id, load_date),
           count(*) AS n, min(snapshot_id) AS first_id, max(load_date) AS last_loaded
    FROM consumable_levels
    WHERE report_time IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY ALL
)
SELECT report_time, serial_number, sum(n)::BIGINT AS copies, min(first_id) AS kept_snapshot_id,
       max(last_loaded) AS last_load_date, count(*) > 1 AS conflicting
FROM editions
GROUP BY report_time, serial_number
HAVING sum(n) > 1

WITH places AS (
    SELECT *, to_json([customer_name, site, building, floor, asset_number])::VARCHAR AS place
    FROM daily_snapshots
), changes AS (
    SELECT *, place IS DISTINCT FROM lag(place)
              OVER (PARTITION BY serial_number ORDER BY report_date) AS moved
    FROM places
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY serial_number ORDER BY report_date) AS stay
    FROM changes
)
SELECT serial_number, min(report_date) AS valid_from,
       lead(min(report_date)) OVER (PARTITION BY serial_number ORDER BY stay) AS valid_to,
       max(report_date) AS last_seen, customer_name, site, building, floor, asset_number
FROM numbered
GROUP BY serial_number, stay, customer_name, site, building, floor, asset_number

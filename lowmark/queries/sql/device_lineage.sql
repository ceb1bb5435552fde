WITH RECURSIVE tags AS (
    SELECT DISTINCT serial_number, customer_name, asset_number
    FROM consumable_levels
    WHERE serial_number <> 'XXXXXXXXXX'
), reach AS (
    SELECT serial_number, serial_number AS other FROM tags
    UNION
    SELECT r.serial_number, b.serial_number
    FROM reach r
    JOIN tags a ON a.serial_number = r.other
    JOIN tags b ON b.customer_name = a.customer_name AND b.asset_number = a.asset_number
)
SELECT r.serial_number, min(other) AS lineage_serial, count(*) AS lineage_size,
       first(other ORDER BY report_date DESC NULLS LAST, snapshot_id DESC) AS current_serial
FROM reach r JOIN final_snapshots f ON f.serial_number = r.other
GROUP BY r.serial_number

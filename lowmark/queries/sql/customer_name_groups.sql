WITH RECURSIVE mentions AS (
    SELECT customer_name AS name, serial_number AS serial FROM consumable_levels
    UNION
    SELECT company_name, serial FROM past_delivery_data
), reach AS (
    SELECT name, name AS other FROM mentions WHERE name IS NOT NULL
    UNION
    SELECT r.name, b.name
    FROM reach r
    JOIN mentions a ON a.name = r.other
    JOIN mentions b ON b.serial = a.serial
    WHERE a.serial <> 'XXXXXXXXXX' AND b.name IS NOT NULL
), usage AS (
    SELECT customer_name AS other, count(*) AS reports FROM consumable_levels GROUP BY ALL
)
SELECT name, first(other ORDER BY coalesce(reports, 0) DESC, other) AS group_name,
       count(*) AS group_size
FROM reach LEFT JOIN usage USING (other)
GROUP BY name

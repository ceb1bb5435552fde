SELECT serial_number, supplies, count(delivery_id) AS n, count(delivery_id) = 0 AS never_delivered
FROM tracked_devices LEFT JOIN past_delivery_data ON serial = serial_number
GROUP BY serial_number, supplies

SELECT serial_number, count(*) AS supplies FROM deliver_status GROUP BY serial_number

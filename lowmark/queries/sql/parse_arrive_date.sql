SELECT delivery_id, serial, arrive_date, arrival_day AS deliver_date FROM shipments

SELECT * FROM deliver_status WHERE need_refill = 1 AND need_refill_count = 0

SELECT run_date, serial_number, goods_type, level,
       flag::INT AS need_refill, counter::INT AS need_refill_count
FROM replayed_states
WHERE hindsight

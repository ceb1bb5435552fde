SELECT serial_number, goods_type, DATE '2024-03-29' AS last_update_date, goods_name,
       CASE WHEN judged_today THEN s.need_refill
            WHEN level < 30 AND never_delivered THEN 1
            ELSE 0 END AS need_refill,
       CASE WHEN judged_today THEN s.need_refill_count
            ELSE s.need_refill * (s.need_refill_count + 1) END AS need_refill_count,
       NOT judged_today AND coalesce(level < 30, false) AND NOT never_delivered AS suppressed
FROM status_levels s JOIN delivery_counts USING (serial_number)

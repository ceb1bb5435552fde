SELECT customer_name,
       CASE WHEN is_new THEN 'first_seen'
            WHEN previous_flag THEN 'rose_while_low'
            WHEN previous_level IS NULL THEN 'after_missing_reading'
            WHEN previous_level < 30 THEN 'after_suppression'
            ELSE 'went_low' END AS cause,
       count(*) AS alerts,
       count(DISTINCT (serial_number, goods_type)) AS supplies,
       count(*) FILTER (level < 0) AS negative_alerts
FROM replayed_states
WHERE hindsight AND flag AND counter = 0
GROUP BY ALL

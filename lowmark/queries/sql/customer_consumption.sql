SELECT customer_name, date_trunc('month', report_date)::DATE AS report_month, goods_type,
       count(DISTINCT serial_number) AS devices,
       sum(greatest(previous_level - level, 0))::BIGINT AS points_used,
       count(*) FILTER (level - previous_level >= 30) AS replacements,
       sum(if(level - previous_level >= 30, previous_level, 0))::BIGINT AS points_discarded
FROM daily_levels
WHERE previous_level IS NOT NULL
GROUP BY ALL

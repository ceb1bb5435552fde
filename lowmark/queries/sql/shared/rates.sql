-- The points that each supply with at least 7 daily levels used, and over how many days.
SELECT serial_number, goods_type,
       arg_max_null(product_model_name, report_date) AS product_model_name,
       sum(greatest(previous_level - level, 0)) AS points,
       max(report_date) - min(report_date) AS span
FROM daily_levels
GROUP BY serial_number, goods_type
HAVING count(*) >= 7

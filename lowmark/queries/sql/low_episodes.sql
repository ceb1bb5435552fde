WITH numbered AS (
    SELECT *, count(*) FILTER (level >= 30) OVER supply AS episode,
           lead(report_date) OVER supply AS next_date
    FROM daily_levels
    WINDOW supply AS (PARTITION BY serial_number, goods_type ORDER BY report_date)
)
SELECT serial_number, goods_type,
       min(report_date) AS start_date,
       max(report_date) AS end_date,
       count(*) AS readings,
       min(level) AS min_level,
       min(report_date) FILTER (level = 0) AS empty_date,
       arg_max_null(next_date, report_date) AS recovered_date
FROM numbered
WHERE level < 30
GROUP BY serial_number, goods_type, episode

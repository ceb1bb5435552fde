WITH numbered AS (
    SELECT *, (report_date - DATE '2024-01-01')::HUGEINT AS x,
           count(*) FILTER (level - previous_level >= 30)
               OVER (PARTITION BY serial_number, goods_type ORDER BY report_date) AS cartridge
    FROM daily_levels
    WHERE report_date <= DATE '2024-03-29'
), fitted AS (
    SELECT * FROM numbered
    QUALIFY cartridge = max(cartridge) OVER (PARTITION BY serial_number, goods_type)
), trends AS (
    SELECT serial_number, goods_type,
           max(report_date) AS last_date,
           arg_max(level, report_date) AS level,
           count(*) AS readings,
           CASE WHEN count(*) >= 3
                THEN (count(*) * sum(x * level) - sum(x) * sum(level))
                     / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS slope
    FROM fitted
    GROUP BY serial_number, goods_type
)
SELECT *, CASE WHEN slope < 0 THEN level / -slope END AS days_left FROM trends

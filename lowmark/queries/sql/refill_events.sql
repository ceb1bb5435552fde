SELECT serial_number, goods_type, report_date, level, previous_date, previous_level,
       level - previous_level >= 30 AS is_replacement,
       CASE WHEN is_replacement THEN report_date - (
           SELECT max(r.report_date)
           FROM replacements r
           WHERE r.serial_number = d.serial_number AND r.goods_type = d.goods_type
             AND r.report_date < d.report_date
       ) END::INT AS days_in_use
FROM daily_levels d
WHERE level > previous_level

-- The level history with its report date.
SELECT *,
       CASE WHEN regexp_matches(report_time, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}')
                 AND report_time[7:10] <> '0000'
            THEN try_cast(report_time[7:10] || '-' || report_time[1:2] || '-' || report_time[4:5]
                          AS DATE)
       END AS report_date
FROM consumable_levels

WITH last_reports AS (
    SELECT serial_number, customer_name, report_date AS last_report_date,
           CASE WHEN regexp_matches(usage_count_date, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}')
                     AND usage_count_date[7:10] <> '0000'
                THEN try_cast(usage_count_date[7:10] || '-' || usage_count_date[1:2] || '-'
                              || usage_count_date[4:5] AS DATE)
           END AS last_contact_date
    FROM current_snapshots
    WHERE report_date IS NOT NULL
)
SELECT serial_number,
       CASE WHEN last_report_date IS NULL THEN 'never_reported'
            WHEN last_report_date < DATE '2024-03-22' THEN 'not_reporting'
            WHEN last_contact_date < DATE '2024-03-22' THEN 'offline' END AS reason,
       customer_name, last_report_date, last_contact_date
FROM tracked_devices LEFT JOIN last_reports USING (serial_number)
WHERE reason IS NOT NULL

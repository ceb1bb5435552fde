SELECT (3 - grouping(country) - grouping(region) - grouping(customer_name))::INT AS depth,
       country, region, customer_name,
       count(DISTINCT serial_number) AS devices,
       count(level) AS readings,
       count(*) FILTER (level < 30) AS low_supplies,
       count(DISTINCT serial_number) FILTER (level < 30) AS low_devices,
       low_supplies / nullif(readings, 0) AS low_share
FROM current_cells
GROUP BY ROLLUP (country, region, customer_name)

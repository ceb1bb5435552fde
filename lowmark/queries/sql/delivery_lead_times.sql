WITH leads AS (
    SELECT region, goods_type,
           CASE WHEN arrival_day >= order_day THEN (arrival_day - order_day)::INT END AS lead_days
    FROM shipments LEFT JOIN final_snapshots USING (serial_number)
)
SELECT region, goods_type, count(*) AS lines, count(lead_days) AS usable_lines,
       avg(lead_days) AS mean_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(count(lead_days) + 1) // 2] AS median_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(count(lead_days) * 9 + 9) // 10] AS p90_days
FROM leads
GROUP BY region, goods_type

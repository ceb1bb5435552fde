WITH filled (table_name, rows_before) AS (
    SELECT 'consumable_levels', count(*) FROM consumable_levels
    UNION ALL SELECT 'past_delivery_data', count(*) FROM past_delivery_data
    UNION ALL SELECT 'deliver_status', count(*) FROM deliver_status
    UNION ALL SELECT 'product_level', count(*) FROM product_level
    UNION ALL SELECT 'need_deliver_report', count(*) FROM dispatch_report
    UNION ALL SELECT 'config', 1
)
SELECT *, (table_name = 'config')::BIGINT AS rows_after,
       if(table_name = 'config', 0, NULL) AS threshold
FROM filled

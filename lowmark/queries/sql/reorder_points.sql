WITH paces AS (
    SELECT product_model_name, goods_type, count(*) AS supplies,
           list_sort(list(points / span))[(count(*) * 9 + 9) // 10] AS rate
    FROM rates
    WHERE product_model_name IS NOT NULL
    GROUP BY product_model_name, goods_type
), waits AS (
    SELECT goods_type,
           list_sort(list(arrival_day - order_day))[(count(*) * 9 + 9) // 10]::INT AS lead_days
    FROM shipments
    WHERE arrival_day >= order_day
    GROUP BY goods_type
)
SELECT *, ceil(rate * lead_days)::BIGINT AS reorder_level
FROM paces LEFT JOIN waits USING (goods_type)

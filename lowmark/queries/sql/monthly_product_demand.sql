WITH monthly AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month, goods_name, count(*) AS lines,
           count(DISTINCT serial) AS devices, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM shipments
    WHERE goods_name IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, (rank() OVER (PARTITION BY m.order_month ORDER BY m.units DESC))::INT AS units_rank,
       m.units - coalesce(p.units, 0) AS units_change
FROM monthly m
LEFT JOIN monthly p
  ON p.goods_name = m.goods_name AND p.order_month + INTERVAL 1 MONTH = m.order_month

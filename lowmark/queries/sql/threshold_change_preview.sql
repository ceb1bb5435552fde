WITH trials AS (
    SELECT s.*, c.level, unnest(range(10, 55, 5))::INT AS threshold,
           coalesce(c.level > p.product_level, false) AS rose,
           s.last_update_date IS NOT DISTINCT FROM DATE '2024-03-29' AS judged_today
    FROM register_supplies s
    LEFT JOIN current_cells c ON c.serial_number = s.serial_number AND c.goods_type = s.goods_type
    LEFT JOIN product_level p ON p.serial_number = s.serial_number AND p.goods_type = s.goods_type
    WHERE s.serial_number IN (SELECT serial_number FROM current_snapshots)
), outcomes AS (
    SELECT *,
           coalesce(CASE WHEN judged_today THEN need_refill = 1 AND (need_refill_count = 0 OR rose)
                         ELSE level < 30 AND (need_refill = 0 OR rose) END, false) AS usual,
           coalesce(CASE WHEN threshold = 30 THEN usual
                         ELSE level < threshold AND (need_refill = 0 OR rose
                                                     OR judged_today AND need_refill_count = 0) END,
                    false) AS listed
    FROM trials
)
SELECT threshold, goods_type,
       count(*) FILTER (listed) AS pending,
       count(*) FILTER (listed AND NOT usual) AS added,
       count(*) FILTER (usual AND NOT listed) AS dropped
FROM outcomes
GROUP BY threshold, goods_type

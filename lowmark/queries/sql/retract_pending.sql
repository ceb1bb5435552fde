WITH marked AS (
    SELECT *, last_update_date IS NOT DISTINCT FROM DATE '2024-03-29'
              AND need_refill = 1 AND need_refill_count = 0 AS retracted
    FROM deliver_status
)
SELECT * REPLACE (if(retracted, NULL, last_update_date) AS last_update_date,
                  if(retracted, 0, need_refill) AS need_refill)
FROM marked

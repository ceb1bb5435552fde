SELECT goods_type, 40 AS threshold, true AS changed,
       count(*) FILTER (retracted) AS retracted,
       count(*) FILTER (need_refill = 1 AND need_refill_count = 0) AS still_pending
FROM retract_pending
GROUP BY goods_type

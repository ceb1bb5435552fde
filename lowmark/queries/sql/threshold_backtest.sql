WITH candidates AS (
    SELECT unnest(range(10, 55, 5))::INT AS threshold, goods_type FROM supply_catalog
), flags AS (
    SELECT *, coalesce(level < threshold, false) AND NOT spared AS flag
    FROM replayed_levels JOIN candidates USING (goods_type)
    WHERE hindsight
), raised AS (
    SELECT * FROM flags
    QUALIFY flag AND (rose OR NOT lag(flag, 1, false)
                      OVER (PARTITION BY threshold, serial_number, goods_type ORDER BY run))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY threshold, goods_type, run) AS that_day FROM raised
)
SELECT threshold, goods_type,
       count(run) AS alerts,
       count(DISTINCT serial_number) AS devices,
       count(*) FILTER (level = 0) AS empty_alerts,
       coalesce(max(that_day), 0) AS peak_alerts
FROM candidates LEFT JOIN counted USING (threshold, goods_type)
GROUP BY ALL

WITH RECURSIVE numbered AS (
    SELECT serial_number, goods_type, report_date, level,
           row_number() OVER (PARTITION BY serial_number, goods_type ORDER BY report_date) AS n
    FROM daily_snapshots JOIN tracked_cells USING (snapshot_id)
    WHERE level IS NOT NULL
), judged AS (
    SELECT *, NULL::BIGINT AS delta, 0 AS need_refill FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.*, r.level::BIGINT - j.level,
           (r.level <= 30 AND r.level < j.level AND j.need_refill = 0)::INT
    FROM judged j
    JOIN numbered r
      ON r.serial_number = j.serial_number AND r.goods_type = j.goods_type AND r.n = j.n + 1
)
SELECT * EXCLUDE (n) FROM judged

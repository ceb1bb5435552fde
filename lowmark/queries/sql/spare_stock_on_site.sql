WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number, goods_type
                                 ORDER BY moved_on, units DESC) AS n
    FROM (SELECT serial_number, goods_type, arrival_day AS moved_on, quantity::BIGINT AS units
          FROM shipments
          WHERE serial IS NOT NULL AND goods_type IS NOT NULL AND quantity > 0
          UNION ALL
          SELECT serial_number, goods_type, report_date, -1 FROM replacements)
    WHERE moved_on <= DATE '2024-03-29'
), stock AS (
    SELECT DISTINCT serial_number, goods_type, 0::BIGINT AS n, 0::BIGINT AS units,
           0::BIGINT AS spare, false AS is_uncovered
    FROM moves
    UNION ALL
    SELECT m.serial_number, m.goods_type, m.n, m.units,
           greatest(s.spare + m.units, 0), s.spare + m.units < 0
    FROM stock s
    JOIN moves m
      ON m.serial_number = s.serial_number AND m.goods_type = s.goods_type AND m.n = s.n + 1
)
SELECT serial_number, goods_type,
       sum(greatest(units, 0))::BIGINT AS delivered_units,
       count(*) FILTER (units < 0) AS replacements,
       count(*) FILTER (is_uncovered) AS uncovered,
       arg_max(spare, n) AS spare_units
FROM stock
GROUP BY serial_number, goods_type

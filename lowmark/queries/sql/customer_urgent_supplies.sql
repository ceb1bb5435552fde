SELECT customer_name,
       (row_number() OVER (PARTITION BY customer_name
                           ORDER BY level, serial_number, goods_type))::INT AS "position",
       serial_number, goods_type, site, level,
       count(*) OVER (PARTITION BY customer_name) AS candidates
FROM current_cells
WHERE level BETWEEN 0 AND 29
QUALIFY "position" <= 10

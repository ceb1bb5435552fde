WITH medians AS (
    SELECT *, count(*) OVER (PARTITION BY product_model_name, goods_type) AS peers
    FROM rates
    QUALIFY row_number() OVER (PARTITION BY product_model_name, goods_type ORDER BY points / span)
            = (peers + 1) // 2
)
SELECT r.serial_number, goods_type, product_model_name,
       r.points / r.span AS rate, m.points / m.span AS peer_median, peers
FROM rates r JOIN medians m USING (product_model_name, goods_type)
WHERE peers >= 5 AND m.points > 0 AND r.points * m.span > 3 * m.points * r.span

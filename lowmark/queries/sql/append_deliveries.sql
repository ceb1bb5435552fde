WITH history AS (
    SELECT delivery_id, NULL::VARCHAR AS file_name, NULL::BIGINT AS row_idx,
           * EXCLUDE (delivery_id, load_date)
    FROM past_delivery_data
    UNION ALL
    SELECT NULL, * EXCLUDE (deliver_date) FROM parse_delivery_sheets
), products AS (
    SELECT goods_name,
           first(goods_type ORDER BY delivery_id NULLS LAST, file_name, row_idx) AS known_type
    FROM history
    WHERE goods_type IS NOT NULL
    GROUP BY goods_name
)
SELECT history.* REPLACE (coalesce(goods_type, known_type) AS goods_type)
FROM history LEFT JOIN products USING (goods_name)

WITH untracked AS (
    SELECT serial_number, goods_type FROM all_supply_levels WHERE serial_number IS NOT NULL
    EXCEPT
    SELECT serial_number, goods_type FROM deliver_status
)
SELECT *, false AS is_new FROM deliver_status
UNION ALL
SELECT serial_number, goods_type, NULL, goods_name, 0, 0, true
FROM untracked LEFT JOIN first_products USING (serial_number, goods_type)

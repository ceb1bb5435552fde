WITH picks AS (
    SELECT customer_name, site, count(*) AS supplies, count(DISTINCT serial_number) AS devices,
           list_sort(list(serial_number || ':' || goods_type)) AS items
    FROM pending_dispatch JOIN current_snapshots USING (serial_number)
    GROUP BY customer_name, site
), contacts AS (
    SELECT customer_name, site, address, goods_receiver_name, goods_receiver_phone
    FROM past_delivery_data JOIN current_snapshots ON serial = serial_number
    WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_name, site ORDER BY delivery_id DESC) = 1
)
SELECT p.*, address, goods_receiver_name, goods_receiver_phone
FROM picks p
LEFT JOIN contacts c
  ON p.customer_name IS NOT DISTINCT FROM c.customer_name AND p.site IS NOT DISTINCT FROM c.site

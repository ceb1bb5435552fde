SELECT goods_name, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM past_delivery_data
WHERE goods_name IS NOT NULL
GROUP BY goods_name
QUALIFY lines * 100 >= total_lines

SELECT * EXCLUDE (product_level, judged_today) FROM status_levels

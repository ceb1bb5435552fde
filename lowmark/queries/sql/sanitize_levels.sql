SELECT *, CASE WHEN level >= 0 THEN level END AS product_level FROM filter_applicable

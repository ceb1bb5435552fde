SELECT *, level < 30 AS is_low FROM filter_applicable

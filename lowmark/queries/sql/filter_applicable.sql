SELECT * FROM unpivot_levels WHERE level IS NOT NULL

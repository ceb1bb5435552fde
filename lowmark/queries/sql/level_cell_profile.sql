WITH column_cells AS (
    SELECT column_name AS level_column, row_idx, texts[place] AS cell, numbers[place] AS level
    FROM sheet_columns
    LEFT JOIN typed_sheet_rows ON folder = 'levels' AND row_idx >= 3 AND cells[1] <> ''
    WHERE place > 10
), strays AS (
    SELECT level_column, cell AS top_stray
    FROM column_cells
    WHERE cell IS NOT NULL AND level IS NULL
    GROUP BY level_column, cell
    QUALIFY row_number() OVER (PARTITION BY level_column ORDER BY count(*) DESC, cell) = 1
)
SELECT level_column,
       count(row_idx) - count(cell) AS absent,
       count(cell) - count(level) AS stray,
       count(*) FILTER (level < 0) AS negative,
       count(*) FILTER (level > 100) AS over_100,
       count(*) FILTER (level BETWEEN 0 AND 100) AS in_range,
       top_stray
FROM column_cells LEFT JOIN strays USING (level_column)
GROUP BY level_column, top_stray

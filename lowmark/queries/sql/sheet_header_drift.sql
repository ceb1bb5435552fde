WITH headings AS (
    SELECT place, if(place = 6, 'level', column_name) AS heading FROM sheet_columns
), headers AS (
    SELECT file_name, any_value(cells) FILTER (row_idx = 2) AS cells
    FROM level_sheet_rows
    GROUP BY file_name
), places AS (
    SELECT *, unnest(range(1, greatest(len(cells), 46) + 1))::INT AS place FROM headers
), written AS (
    SELECT file_name, place, nullif(cells[place], '') AS found,
           translate(trim(found, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -',
                     'abcdefghijklmnopqrstuvwxyz__') AS meant
    FROM places
)
SELECT file_name, w.place AS "position", here.heading AS expected, found, there.place AS belongs_at
FROM written w
LEFT JOIN headings here ON here.place = w.place
LEFT JOIN headings there ON there.heading = w.meant
WHERE meant IS DISTINCT FROM here.heading

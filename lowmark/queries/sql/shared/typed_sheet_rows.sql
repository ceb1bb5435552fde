-- The rows of both kinds of sheet, with every cell as text and as a number rounded up.
WITH texts AS (
    SELECT *,
           [CASE WHEN cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
                                   '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN',
                                   'None', 'n/a', 'nan', 'null')
                 THEN cell END FOR cell IN cells] AS texts
    FROM (SELECT 'levels' AS folder, * FROM level_sheet_rows
          UNION ALL
          SELECT 'deliveries', * FROM delivery_sheet_rows)
)
SELECT *,
       [CASE WHEN regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')
             THEN try_cast(try_cast(split_part(cell, '.', 1) AS HUGEINT)
                           + regexp_matches(cell, '^ *[0-9]+\.0*[1-9]')::INT AS INT)
        END FOR cell IN cells] AS numbers
FROM texts

-- The empty first branch lends its column names to the cells, by position.
SELECT '' AS file_name, 0::BIGINT AS row_idx, * EXCLUDE (snapshot_id, load_date, report_time)
FROM consumable_levels
WHERE false
UNION ALL
SELECT file_name, row_idx,
       texts[1], texts[2], texts[3], texts[4], texts[5],
       texts[6], texts[7], texts[8], texts[9], texts[10],
       numbers[11], numbers[12], numbers[13], numbers[14], numbers[15], numbers[16],
       numbers[17], numbers[18], numbers[19], numbers[20], numbers[21], numbers[22],
       numbers[23], numbers[24], numbers[25], numbers[26], numbers[27], numbers[28],
       numbers[29], numbers[30], numbers[31], numbers[32], numbers[33], numbers[34],
       numbers[35], numbers[36], numbers[37], numbers[38], numbers[39], numbers[40],
       numbers[41], numbers[42], numbers[43], numbers[44], numbers[45], numbers[46]
FROM typed_sheet_rows
WHERE folder = 'levels' AND row_idx >= 3 AND cells[1] <> ''

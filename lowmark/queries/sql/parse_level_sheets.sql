WITH banners AS (
    SELECT file_name, texts[2] AS banner
    FROM typed_sheet_rows
    WHERE folder = 'levels' AND row_idx = 1 AND cells[1] <> ''
)
SELECT n.file_name, row_idx,
       CASE WHEN regexp_matches(banner, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{4}')
                 AND banner[7:10] <> '0000'
            THEN try_cast(banner[7:10] || '-' || banner[1:2] || '-' || banner[4:5] AS DATE)
       END AS report_date,
       if(b.file_name IS NULL, '0', banner) AS report_time,
       n.* EXCLUDE (file_name, row_idx)
FROM normalize_cells n LEFT JOIN banners b ON b.file_name = n.file_name

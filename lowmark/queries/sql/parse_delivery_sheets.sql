SELECT file_name, row_idx, texts[1] AS serial, texts[2] AS model, texts[3] AS case_id,
       texts[4] AS company_name, texts[5] AS order_date, texts[6] AS arrive_date,
       texts[7] AS goods_receiver_name, texts[8] AS address, texts[9] AS goods_receiver_phone,
       texts[10] AS goods_name, numbers[11] AS quantity, texts[12] AS remark,
       texts[13] AS goods_type, texts[14] AS unamed,
       CASE WHEN regexp_matches(arrive_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND arrive_date[1:4] <> '0000'
            THEN try_cast(arrive_date[1:10] AS DATE) END AS deliver_date
FROM typed_sheet_rows
WHERE folder = 'deliveries' AND cells[1] NOT IN ('', '序号')

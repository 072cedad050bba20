WITH split AS (
    SELECT file_name, line_no, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS text,
           [if(regexp_full_match(t, '-?\d+(\.0)?'), try_cast(split_part(t, '.', 1) AS BIGINT), NULL)
            FOR t IN text] AS number,
           CASE WHEN regexp_full_match(text[1], '\d{4}/\d\d?/\d\d?') AND text[1] NOT LIKE '0000%'
                THEN try_strptime(text[1], '%Y/%m/%d')::DATE END AS day
    FROM daily_csv_lines
)
SELECT file_name, line_no,
       CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN len(raw) <> 8 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
            WHEN lower(text[1]) = 'post_date' THEN 'header'
            WHEN day IS NULL THEN 'bad_date'
            WHEN list_bool_or([text[i] IS NOT NULL AND number[i] IS NULL FOR i IN [2, 3, 6, 7, 8]])
                THEN 'bad_number'
            WHEN number[2] IS NULL OR number[3] IS NULL OR number[8] IS NULL THEN 'missing_value'
            ELSE 'ok' END AS status,
       if(status = 'ok', day, NULL) AS post_date,
       if(status = 'ok', number[2], NULL) AS sku,
       if(status = 'ok', number[3], NULL) AS store_num,
       if(status = 'ok', text[4], NULL) AS dayofweek_nm,
       if(status = 'ok', text[5], NULL) AS dept_store_grade,
       if(status = 'ok', number[6], NULL) AS days_to_eol,
       if(status = 'ok', number[7], NULL) AS inv_oh_ut_qn,
       if(status = 'ok', number[8], NULL) AS sls_ut_qn
FROM split

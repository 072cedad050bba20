WITH delivery AS (
    SELECT * FROM ${daily_csv_ingest}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY post_date, store_num, sku ORDER BY file_name DESC, line_no DESC
    ) = 1
)
SELECT post_date, store_num, sku,
       if(status IS NULL, t.days_to_eol, d.days_to_eol) AS days_to_eol,
       if(status IS NULL, t.inv_oh_ut_qn, d.inv_oh_ut_qn) AS inv_oh_ut_qn,
       if(status IS NULL, t.sls_ut_qn, d.sls_ut_qn) AS sls_ut_qn,
       CASE WHEN loaded_at IS NULL THEN 'inserted'
            WHEN status IS NULL THEN 'kept'
            WHEN t.days_to_eol IS NOT DISTINCT FROM d.days_to_eol
                 AND t.inv_oh_ut_qn IS NOT DISTINCT FROM d.inv_oh_ut_qn
                 AND t.sls_ut_qn = d.sls_ut_qn THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ${latest_daily_versions} t
FULL JOIN delivery d USING (post_date, store_num, sku)

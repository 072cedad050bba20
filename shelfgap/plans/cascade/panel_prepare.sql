WITH paired AS (
    SELECT post_date, sku, store_num,
           coalesce(dayofweek_nm, 'nan') AS dayofweek_nm,
           coalesce(style_id::VARCHAR, 'nan') AS style_id,
           coalesce(size_id::VARCHAR, 'nan') AS size_id,
           coalesce(color_id::VARCHAR, 'nan') AS color_id,
           post_date - pres_eff_date AS days_started,
           days_to_eol,
           CASE WHEN days_to_eol <= 30 THEN 'EOL'
                WHEN days_started > 21 AND days_to_eol > 30 THEN 'Carryover'
                WHEN days_started <= 22 THEN 'Newness'
                ELSE '' END AS floorset,
           CASE WHEN inv_oh_ut_qn < sls_ut_qn THEN sls_ut_qn ELSE inv_oh_ut_qn END AS inv_oh_ut_qn,
           sls_ut_qn
    FROM ${dated_daily_stock}
    JOIN ${dated_presentation} USING (sku, store_num)
    LEFT JOIN sku_info USING (sku)
)
SELECT *,
       (sls_ut_qn > 0)::BIGINT AS sale_flag,
       coalesce(inv_oh_ut_qn > 0, false)::BIGINT AS inv_flag
FROM paired
WHERE days_started >= 0

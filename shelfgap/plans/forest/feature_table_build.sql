WITH latest AS (
    SELECT *, post_date - dayofweek(post_date)::INTEGER AS week
    FROM ${dated_daily_stock}
    WHERE post_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_date, store_num, sku
        ORDER BY loaded_at DESC, sls_ut_qn DESC, inv_oh_ut_qn DESC NULLS LAST,
                 days_to_eol DESC NULLS LAST, dept_store_grade DESC NULLS LAST
    ) = 1
)
SELECT post_date, store_num, sku, store_num || '-' || sku AS product_key,
       dayname(post_date) AS dayofweek_nm, dept_store_grade, department_id, class_id, style_id,
       inv_oh_ut_qn, sls_ut_qn,
       CASE WHEN inv_oh_ut_qn IS NULL THEN NULL
            WHEN inv_oh_ut_qn > 0 OR sls_ut_qn > 0 THEN 'Inv'
            WHEN sls_ut_qn = 0 THEN 'StockOut' END AS ooo_flag,
       if(department_id IS NULL, NULL, sum(coalesce(inv_oh_ut_qn, 0)) OVER department_day)::DOUBLE
           AS department_inventory,
       if(department_id IS NULL, NULL, sum(sls_ut_qn) OVER department_day)::DOUBLE
           AS department_sales,
       if(class_id IS NULL, NULL, sum(coalesce(inv_oh_ut_qn, 0)) OVER class_day)::DOUBLE
           AS class_inventory,
       if(class_id IS NULL, NULL, sum(sls_ut_qn) OVER class_day)::DOUBLE
           AS class_sales,
       if(style_id IS NULL, NULL, sum(coalesce(inv_oh_ut_qn, 0)) OVER style_day)::DOUBLE
           AS style_inventory,
       if(style_id IS NULL, NULL, sum(sls_ut_qn) OVER style_day)::DOUBLE
           AS style_sales,
       CASE WHEN store_num || department_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY store_num, department_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY store_num, department_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY store_num, department_id)
       END AS store_dept_si,
       CASE WHEN store_num || class_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY store_num, class_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY store_num, class_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY store_num, class_id)
       END AS store_class_si,
       CASE WHEN store_num || style_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY store_num, style_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY store_num, style_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY store_num, style_id)
       END AS store_style_si,
       CASE WHEN dept_store_grade || department_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, department_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, department_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, department_id)
       END AS dpt_grade_dept_si,
       CASE WHEN dept_store_grade || class_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, class_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, class_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, class_id)
       END AS dpt_grade_class_si,
       CASE WHEN dept_store_grade || style_id::VARCHAR IS NOT NULL
             AND avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, style_id) > 0
            THEN avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, style_id, week)
               / avg(sls_ut_qn) OVER (PARTITION BY dept_store_grade, style_id)
       END AS dpt_grade_style_si
FROM latest
LEFT JOIN sku_info USING (sku)
WINDOW department_day AS (PARTITION BY store_num, post_date, department_id),
       class_day AS (PARTITION BY store_num, post_date, class_id),
       style_day AS (PARTITION BY store_num, post_date, style_id)

WITH daily AS (
    SELECT 'daily_stock' AS table_name, count(*) AS n_rows,
           count(*) - count(post_date) AS unreadable_date,
           count(post_date)
               - count(DISTINCT (store_num, sku, post_date)) FILTER (post_date IS NOT NULL)
               AS repeated_key,
           count(*) - count(inv_oh_ut_qn) AS null_stock,
           count(*) FILTER (inv_oh_ut_qn < 0) AS negative_stock,
           count(*) FILTER (inv_oh_ut_qn < sls_ut_qn) AS stock_below_sales,
           count(*) FILTER (sls_ut_qn < 0) AS negative_sales,
           count(*) - count(days_to_eol) AS null_days_to_eol,
           count(post_date) FILTER (dayofweek_nm IS DISTINCT FROM dayname(post_date))
               AS wrong_weekday,
           (SELECT count(*) FROM daily_stock ANTI JOIN sku_info USING (sku)) AS unknown_sku,
           (SELECT count(*) FROM daily_stock ANTI JOIN presentation_dates USING (store_num, sku))
               AS no_presentation
    FROM ${dated_daily_stock}
), skus AS (
    SELECT 'sku_info' AS table_name, count(*) AS n_rows,
           count(*) FILTER (style_id IS NULL OR color_id IS NULL OR size_id IS NULL)
               AS missing_attribute
    FROM sku_info
), periods AS (
    SELECT 'presentation_dates' AS table_name, count(*) AS n_rows,
           count(*) - count(pres_eff_date) AS unreadable_start,
           count(*) FILTER (pres_disc_date < pres_eff_date) AS ends_before_start,
           count(*) - count(DISTINCT (store_num, sku)) AS repeated_key
    FROM ${dated_presentation}
)
SELECT table_name, rule, n_rows, n_bad
FROM (FROM daily UNION ALL BY NAME FROM skus UNION ALL BY NAME FROM periods)
UNPIVOT (n_bad FOR rule IN (COLUMNS(* EXCLUDE (table_name, n_rows))))

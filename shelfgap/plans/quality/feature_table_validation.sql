WITH versions AS (
    SELECT store_num, count(*) AS n
    FROM (SELECT DISTINCT * FROM daily_features)
    GROUP BY store_num, sku, post_date
), repeats AS (
    SELECT store_num, sum(n)::BIGINT AS n_distinct, count(*) FILTER (n > 1) AS conflicting_days
    FROM versions
    GROUP BY store_num
)
SELECT store_num,
       count(*) AS n_rows,
       count(*) - n_distinct AS repeated_rows,
       conflicting_days,
       count(*) FILTER (product_key IS DISTINCT FROM store_num || '-' || sku) AS wrong_key,
       count(*) FILTER (coalesce(ooo_flag, '') NOT IN ('Inv', 'StockOut')) AS odd_flag,
       count(*) FILTER (dayofweek_nm IS DISTINCT FROM dayname(post_date)) AS wrong_weekday,
       count(*) FILTER ((isfinite(department_inventory) AND isfinite(style_sales)
                         AND isfinite(dpt_grade_class_si)) IS NOT TRUE) AS missing_feature,
       count(*) - count(department_id) AS null_department,
       count(*) - count(store_sku) AS unflagged
FROM daily_features
JOIN repeats USING (store_num)
LEFT JOIN ${series_flag_counts} USING (store_num, sku)
GROUP BY store_num, n_distinct, conflicting_days

SELECT product_key,
       count(*) FILTER (ooo_flag = 'Inv') AS n_inv,
       count(*) FILTER (ooo_flag = 'StockOut') AS n_stockout,
       count(*) - n_inv - n_stockout AS n_other,
       count(*) FILTER (
           ooo_flag IN ('Inv', 'StockOut')
           AND (isfinite(department_inventory) AND isfinite(style_sales)
                AND isfinite(dpt_grade_class_si)) IS NOT TRUE
       ) AS n_incomplete,
       CASE WHEN n_inv < 2 THEN 'too_few_in_stock'
            WHEN n_stockout = 0 THEN 'no_stockout'
            WHEN n_incomplete > 0 THEN 'null_feature'
            ELSE 'modelled' END AS status
FROM ${cohort_extract}
GROUP BY product_key

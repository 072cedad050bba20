WITH starts AS (
    SELECT store_num, sku, min(pres_eff_date) AS start_date
    FROM ${dated_presentation}
    WHERE pres_eff_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.store_num, s.sku, start_date,
       min(post_date - start_date) FILTER (inv_oh_ut_qn > 0 OR sls_ut_qn > 0) AS stock_delay,
       min(post_date - start_date) FILTER (sls_ut_qn > 0) AS sale_delay,
       CASE WHEN count(post_date) = 0 THEN 'no_data'
            WHEN min(post_date) > start_date THEN 'launch_unseen'
            WHEN stock_delay IS NULL THEN 'never_stocked'
            WHEN stock_delay = 0 THEN 'on_time'
            ELSE 'late' END AS status
FROM starts s
LEFT JOIN ${dated_daily_stock} d
       ON d.store_num = s.store_num AND d.sku = s.sku AND post_date >= start_date
GROUP BY s.store_num, s.sku, start_date

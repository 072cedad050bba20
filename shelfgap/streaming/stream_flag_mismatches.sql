SELECT DISTINCT post_date, store_num, sku,
       CASE WHEN ooo_flag = 'StockOut' AND (inv_oh_ut_qn > 0 OR sls_ut_qn > 0) THEN 'false_stockout'
            WHEN ooo_flag = 'Inv' AND sls_ut_qn = 0 AND inv_oh_ut_qn <= 0 THEN 'false_in_stock'
       END AS kind
FROM ${dated_daily_stock} JOIN stock_flags USING (post_date, store_num, sku)
WHERE inv_oh_ut_qn IS NOT NULL AND kind IS NOT NULL

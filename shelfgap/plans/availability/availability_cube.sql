SELECT grouping(str_country, brand_store_format, department_id, fiscal_week)::INT AS rolled_up,
       str_country, brand_store_format, department_id, fiscal_week,
       count(*) AS n_rows,
       count(*) FILTER (ooo_flag = 'StockOut') AS stockout_rows,
       count(DISTINCT (store_num, sku)) FILTER (ooo_flag = 'StockOut') AS stockout_series,
       avg((ooo_flag = 'Inv')::INT) AS in_stock_rate
FROM (SELECT DISTINCT * FROM daily_features WHERE ooo_flag IN ('Inv', 'StockOut'))
GROUP BY CUBE (str_country, brand_store_format, department_id, fiscal_week)
HAVING n_rows > 0

SELECT store_num, post_date - dayofweek(post_date)::INT AS week_start,
       count(DISTINCT (sku, post_date)) AS n_days,
       count(DISTINCT (sku, post_date)) FILTER (ooo_flag = 'StockOut') AS stockout_days,
       stockout_days / n_days AS stockout_rate
FROM stock_flags
GROUP BY store_num, week_start

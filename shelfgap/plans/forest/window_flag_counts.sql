SELECT post_date, store_num || '-' || sku AS store_sku, ooo_flag,
       count(*) OVER (PARTITION BY store_num, sku, ooo_flag) AS flag_ct,
       count(*) OVER (PARTITION BY store_num, sku) AS tot_ct
FROM stock_flags

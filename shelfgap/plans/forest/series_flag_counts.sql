SELECT store_num || '-' || sku AS store_sku, store_num, sku,
       count(*) AS tot_ct,
       (sum(1) FILTER (ooo_flag = 'Inv'))::BIGINT AS flag_inv,
       (sum(1) FILTER (ooo_flag = 'StockOut'))::BIGINT AS flag_stockout,
       coalesce(flag_inv >= 2 AND flag_inv < tot_ct, false) AS eligible
FROM stock_flags
GROUP BY store_num, sku

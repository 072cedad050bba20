WITH progress AS (
    SELECT store_num || '-' || sku AS store_sku, post_date,
           count(*) FILTER (ooo_flag = 'Inv') OVER so_far AS inv,
           count(*) FILTER (ooo_flag IS DISTINCT FROM 'Inv') OVER so_far AS other
    FROM stock_flags
    WINDOW so_far AS (PARTITION BY store_num, sku ORDER BY post_date)
)
SELECT store_sku, max(inv) AS n_inv, max(other) AS n_other, min(post_date) AS eligible_from
FROM progress
WHERE inv >= 2 AND other >= 1
GROUP BY store_sku

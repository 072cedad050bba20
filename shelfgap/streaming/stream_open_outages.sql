WITH flags AS (
    SELECT *,
           max(post_date) FILTER (ooo_flag = 'Inv') OVER (PARTITION BY store_num, sku)
               AS last_in_date
    FROM stock_flags
)
SELECT store_num, sku, last_in_date,
       min(post_date) AS out_since,
       max(post_date) AS last_out_date,
       count(DISTINCT post_date) AS out_days,
       out_days >= 7 AS alert
FROM flags
WHERE ooo_flag = 'StockOut' AND (last_in_date IS NULL OR post_date > last_in_date)
GROUP BY store_num, sku, last_in_date

WITH in_days AS (
    SELECT DISTINCT store_num, sku, post_date FROM stock_flags WHERE ooo_flag = 'Inv'
), out_days AS (
    SELECT store_num, sku, post_date FROM stock_flags WHERE ooo_flag = 'StockOut'
    EXCEPT
    SELECT * FROM in_days
), numbered AS (
    SELECT *,
           post_date - (row_number() OVER (PARTITION BY store_num, sku ORDER BY post_date))::INT
               AS run
    FROM out_days
), runs AS (
    SELECT store_num, sku, min(post_date) AS start_date, max(post_date) AS end_date,
           count(*) AS n_days
    FROM numbered
    GROUP BY store_num, sku, run
)
SELECT r.*,
       row_number() OVER (PARTITION BY r.store_num, r.sku ORDER BY start_date) AS episode_no,
       i.sku IS NOT NULL AS restocked
FROM runs r
LEFT JOIN in_days i ON i.store_num = r.store_num AND i.sku = r.sku AND i.post_date = end_date + 1

WITH stocked AS (
    SELECT store_num, sku, post_date, max(sls_ut_qn) AS units, max(inv_oh_ut_qn) AS stock
    FROM ${dated_daily_stock}
    WHERE post_date IS NOT NULL
    GROUP BY ALL
    HAVING stock > 0
), rates AS (
    SELECT store_num, sku, sum(greatest(units, 0)) AS sold, count(*) AS stocked_days
    FROM stocked
    GROUP BY ALL
), idle AS (
    SELECT *,
           post_date - (row_number() OVER (PARTITION BY store_num, sku ORDER BY post_date))::INT
               AS run
    FROM stocked
    WHERE units = 0
)
SELECT store_num, sku, min(post_date) AS start_date, max(post_date) AS end_date,
       count(*) AS n_days, min(stock) AS min_stock,
       sold / stocked_days AS daily_rate, n_days * daily_rate AS expected_units
FROM idle JOIN rates USING (store_num, sku)
GROUP BY store_num, sku, run, sold, stocked_days
HAVING n_days >= 7 AND n_days * sold >= 10 * stocked_days

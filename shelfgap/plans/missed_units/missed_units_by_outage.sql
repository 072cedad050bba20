WITH days AS (
    SELECT store_num, sku, post_date, max(missed) AS units,
           lag(post_date) OVER (PARTITION BY store_num, sku ORDER BY post_date)
               IS DISTINCT FROM post_date - 1 AS begins
    FROM ${store_estimate}
    WHERE is_out
    GROUP BY store_num, sku, post_date
), dated AS (
    SELECT *,
           max(post_date) FILTER (begins) OVER (PARTITION BY store_num, sku ORDER BY post_date)
               AS start_date
    FROM days
)
SELECT store_num, sku, start_date, max(post_date) AS end_date, count(*) AS n_days,
       sum(units)::BIGINT AS missed_units
FROM dated
GROUP BY store_num, sku, start_date

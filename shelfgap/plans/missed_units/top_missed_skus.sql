SELECT store_num,
       (row_number() OVER (PARTITION BY store_num ORDER BY sum(missed) DESC, sku))::INT AS position,
       sku,
       sum(missed)::BIGINT AS missed_units,
       count(DISTINCT post_date) AS stockout_days,
       max(post_date) AS last_stockout_date,
       avg(probability) AS mean_probability
FROM ${store_estimate}
WHERE is_out
GROUP BY store_num, sku
HAVING missed_units > 0
QUALIFY position <= 10

WITH days AS (
    SELECT store_num, style_id, color_id, post_date,
           count(DISTINCT size_id) AS listed,
           count(DISTINCT size_id) FILTER (ooo_flag = 'Inv') AS available
    FROM daily_features
    WHERE ooo_flag IN ('Inv', 'StockOut') AND style_id IS NOT NULL AND color_id IS NOT NULL
    GROUP BY ALL
    HAVING listed >= 2
)
SELECT store_num, style_id, color_id,
       count(*) FILTER (available = listed) AS full_days,
       count(*) FILTER (available BETWEEN 1 AND listed - 1) AS broken_days,
       count(*) FILTER (available = 0) AS empty_days,
       min(post_date) FILTER (available BETWEEN 1 AND listed - 1) AS first_broken_date,
       sum(available) / sum(listed) AS size_availability
FROM days
GROUP BY ALL

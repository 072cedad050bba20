-- The missed units of each series-day, with the caller's table "days" as the daily export.
WITH daily_stock AS (
    SELECT * REPLACE (strftime(post_date, '%Y/%m/%d') AS post_date),
           dayname(days.post_date) AS dayofweek_nm
    FROM days
)
SELECT post_date, store_num, sku, sum(missed)::BIGINT AS units
FROM ${store_estimate}
WHERE is_out
GROUP BY ALL

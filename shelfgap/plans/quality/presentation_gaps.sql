WITH daily AS ${dated_daily_stock},
calendar AS (
    SELECT unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE
               AS post_date
    FROM daily
), missing AS (
    SELECT store_num, sku, post_date
    FROM ${dated_presentation}
    JOIN calendar ON post_date BETWEEN pres_eff_date AND coalesce(pres_disc_date, post_date)
    EXCEPT
    SELECT store_num, sku, post_date FROM daily
), runs AS (
    SELECT *,
           post_date - (row_number() OVER (PARTITION BY store_num, sku ORDER BY post_date))::INT
               AS run
    FROM missing
)
SELECT store_num, sku, min(post_date) AS gap_start, max(post_date) AS gap_end, count(*) AS n_days
FROM runs
GROUP BY store_num, sku, run

WITH weeks AS (
    SELECT store_num, post_date - dayofweek(post_date)::INT AS week_start,
           count(*) FILTER (is_out) AS stockout_rows,
           count(DISTINCT sku) FILTER (is_out) AS stockout_skus,
           sum(sls_ut_qn)::BIGINT AS units_sold,
           sum(missed)::BIGINT AS missed_units
    FROM ${store_estimate}
    GROUP BY ALL
)
SELECT w.*,
       w.missed_units - earlier.missed_units AS missed_change,
       (sum(w.missed_units) OVER (PARTITION BY w.store_num ORDER BY w.week_start))::BIGINT
           AS missed_to_date,
       rank() OVER (PARTITION BY w.week_start ORDER BY w.missed_units DESC) AS store_rank
FROM weeks w
LEFT JOIN weeks earlier ON earlier.store_num = w.store_num AND earlier.week_start = w.week_start - 7

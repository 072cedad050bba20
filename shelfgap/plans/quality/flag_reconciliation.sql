WITH unit_readings AS (
    SELECT store_num, sku, post_date,
           CASE WHEN inv_oh_ut_qn IS NOT NULL AND (inv_oh_ut_qn > 0 OR sls_ut_qn > 0) THEN 'in'
                WHEN sls_ut_qn = 0 AND inv_oh_ut_qn <= 0 THEN 'out'
                ELSE 'other' END AS reading
    FROM ${dated_daily_stock}
    WHERE post_date IS NOT NULL
), flag_readings AS (
    SELECT store_num, sku, post_date,
           CASE ooo_flag WHEN 'Inv' THEN 'in' WHEN 'StockOut' THEN 'out' ELSE 'other' END AS reading
    FROM stock_flags
), by_units AS (
    SELECT store_num, sku, post_date, if(min(reading) = max(reading), min(reading), 'mixed') AS says
    FROM unit_readings GROUP BY ALL
), by_flags AS (
    SELECT store_num, sku, post_date, if(min(reading) = max(reading), min(reading), 'mixed') AS says
    FROM flag_readings GROUP BY ALL
)
SELECT store_num,
       coalesce(by_units.says, 'absent') AS units_verdict,
       coalesce(by_flags.says, 'absent') AS flag_verdict,
       count(*) AS n_days,
       count(DISTINCT sku) AS n_skus
FROM by_units FULL JOIN by_flags USING (store_num, sku, post_date)
GROUP BY ALL

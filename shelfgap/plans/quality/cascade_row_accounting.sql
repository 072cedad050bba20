WITH daily AS ${dated_daily_stock},
displays AS (SELECT * FROM ${dated_presentation} WHERE pres_eff_date IS NOT NULL),
cleaned AS ${store_states},
outcomes AS (
    SELECT store_num, 'bad_date' AS outcome, sls_ut_qn FROM daily WHERE post_date IS NULL
    UNION ALL
    SELECT store_num, 'no_presentation', sls_ut_qn
    FROM daily ANTI JOIN displays USING (store_num, sku) WHERE post_date IS NOT NULL
    UNION ALL
    SELECT store_num, 'before_presentation', sls_ut_qn
    FROM daily JOIN displays USING (store_num, sku) WHERE post_date < pres_eff_date
    UNION ALL
    SELECT store_num, 'inactive_series', sls_ut_qn
    FROM ${panel_prepare} ANTI JOIN cleaned USING (store_num, sku)
    UNION ALL
    SELECT store_num, state, sls_ut_qn FROM cleaned WHERE state = 'neither'
    UNION ALL
    SELECT store_num, method, sls_ut_qn FROM ${store_estimate}
)
SELECT store_num, outcome,
       count(*) AS n_rows,
       sum(sls_ut_qn)::BIGINT AS units_sold,
       count(*) / sum(count(*)) OVER (PARTITION BY store_num) AS share
FROM outcomes
GROUP BY store_num, outcome

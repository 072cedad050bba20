SELECT if(store_num IS NULL, 'all', 'store') AS scope, store_num, sls_ut_qn,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY store_num) AS share,
       count(*) = 1 AS singleton
FROM ${panel_stock_states}
GROUP BY GROUPING SETS ((store_num, sls_ut_qn), (sls_ut_qn))

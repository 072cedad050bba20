WITH days AS (
    SELECT store_num, sku, post_date,
           max(sls_ut_qn_pred) AS demand_units, max(inv_oh_ut_qn) AS stock_units
    FROM ${store_estimate}
    GROUP BY ALL
), windows AS (
    SELECT today.*, count(*) AS window_days, avg(recent.demand_units) AS mean_demand
    FROM days today JOIN days recent USING (store_num, sku)
    WHERE today.post_date - recent.post_date BETWEEN 0 AND 27
    GROUP BY ALL
)
SELECT *, if(mean_demand > 0, if(stock_units < 0, 0, stock_units) / mean_demand, NULL) AS cover_days
FROM windows

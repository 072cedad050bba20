WITH displayed AS (
    SELECT store_num, sku, count(*) AS n_rows, sum(sale_flag)::BIGINT AS sale_ct
    FROM ${panel_prepare}
    GROUP BY ALL
), kept AS (
    SELECT store_num, sku, first_sale_date, max_units,
           count(*) FILTER (state = 'outlier') AS outliers,
           count(*) FILTER (state = 'stockout') AS stockouts
    FROM ${store_states}
    GROUP BY ALL
)
SELECT store_num, sku, sku || '-' || store_num AS sku_str, n_rows, sale_ct, sale_ct >= 2 AS active,
       coalesce(outliers, 0) AS outlier_rows, coalesce(stockouts, 0) AS stockout_rows,
       first_sale_date, max_units
FROM displayed LEFT JOIN kept USING (store_num, sku)

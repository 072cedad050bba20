WITH targets AS MATERIALIZED (SELECT * FROM ${store_estimate} WHERE is_out),
means AS (
    WITH states AS (SELECT * FROM ${store_states})
    SELECT id,
           avg(sls_ut_qn) FILTER (tier = 'exact') AS exact_mean,
           avg(sls_ut_qn) FILTER (tier = 'any_color') AS any_color_mean,
           avg(sls_ut_qn) FILTER (tier = 'style') AS style_mean,
           avg(sls_ut_qn) FILTER (tier = 'prior_floorset') AS prior_floorset_mean
    FROM ${comparable_rows}
    GROUP BY id
)
SELECT post_date, store_num, sku, floorset, first_sale_date, means.* EXCLUDE (id), method,
       if(method = tier, units, 0) AS uncapped_units, max_units, sls_ut_qn_pred
FROM targets LEFT JOIN means USING (id)

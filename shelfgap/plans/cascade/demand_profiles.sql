WITH states AS ${store_states}
SELECT tier, store_num, style_id, dayofweek_nm, floorset, size_id, color_id,
       count(*) AS n_rows,
       count(DISTINCT post_date) AS stock_dates,
       count(DISTINCT post_date) FILTER (sls_ut_qn > 0) AS sale_dates,
       sum(sls_ut_qn) / count(*) AS mean_units,
       sale_dates / stock_dates AS sale_probability
FROM ${tier_members}
GROUP BY tier, store_num, style_id, dayofweek_nm, floorset, size_id, color_id

SELECT store_num, style_id, size_id, color_id, dayofweek_nm, floorset,
       count(*) AS n_rows,
       max(sls_ut_qn) AS max_units,
       count(DISTINCT post_date) AS stock_dates,
       count(DISTINCT post_date) FILTER (sls_ut_qn > 0) AS sale_dates,
       avg(sls_ut_qn) AS mean_units,
       sale_dates / stock_dates AS sale_probability
FROM ${panel_prepare}
WHERE inv_oh_ut_qn > 0
GROUP BY store_num, style_id, size_id, color_id, dayofweek_nm, floorset

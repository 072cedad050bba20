SELECT post_date, sku, store_num, dayofweek_nm, style_id, size_id, color_id, floorset,
       inv_oh_ut_qn, sls_ut_qn, state, first_sale_date, max_units
FROM ${store_states}

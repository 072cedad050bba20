SELECT post_date, sku::VARCHAR AS sku, store_num::VARCHAR AS store_num, dayofweek_nm, style_id,
       size_id, color_id, floorset, inv_oh_ut_qn, sls_ut_qn, sls_ut_qn_pred,
       sku || '-' || store_num AS sku_str, probability, method
FROM ${store_estimate}

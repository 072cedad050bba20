WITH panel AS (
    SELECT p.*, class_id, coalesce(class_id::VARCHAR, 'none') AS scope
    FROM ${panel_prepare} p LEFT JOIN sku_info USING (sku)
)
SELECT post_date, sku::VARCHAR AS sku, store_num::VARCHAR AS store_num, dayofweek_nm, style_id,
       size_id, color_id, floorset, inv_oh_ut_qn, sls_ut_qn, sls_ut_qn_pred,
       sku || '-' || store_num AS sku_str, probability, method, class_id
FROM ${estimate_of_panel}

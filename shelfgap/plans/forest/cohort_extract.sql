SELECT DISTINCT *
FROM daily_features
SEMI JOIN ${series_flag_counts} ON eligible AND store_sku = product_key
WHERE department_id BETWEEN 1 AND 5

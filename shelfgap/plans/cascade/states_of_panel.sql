-- The rows of the caller's table "panel" with their states. Its column "scope" splits it into
-- parts that are treated as separate inputs.
WITH active AS (
    SELECT * FROM panel
    QUALIFY sum(sale_flag) OVER (PARTITION BY scope, store_num, sku) >= 2
), judged AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY scope, store_num, sls_ut_qn) = 1 THEN 'outlier'
                WHEN inv_oh_ut_qn > 0 THEN 'in_stock'
                WHEN inv_oh_ut_qn = 0 AND sls_ut_qn = 0 THEN 'stockout'
                ELSE 'neither' END AS state
    FROM active
)
SELECT *,
       min(post_date) FILTER (sls_ut_qn > 0 AND state <> 'outlier') OVER series AS first_sale_date,
       max(sls_ut_qn) FILTER (state = 'in_stock') OVER series AS max_units
FROM judged
WINDOW series AS (PARTITION BY scope, store_num, sku)

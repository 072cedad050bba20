WITH leveled AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS depth, is_out, sls_ut_qn, missed, sku_info.*
    FROM ${store_estimate} LEFT JOIN sku_info USING (sku)
)
SELECT ['total', 'division', 'department', 'class', 'style'][depth + 1] AS level,
       if(depth >= 1, division_id, NULL) AS division_id,
       if(depth >= 2, department_id, NULL) AS department_id,
       if(depth >= 3, class_id, NULL) AS class_id,
       if(depth >= 4, style_id, NULL) AS style_id,
       count(*) AS n_rows,
       count(*) FILTER (is_out) AS stockout_rows,
       sum(sls_ut_qn)::BIGINT AS units_sold,
       sum(missed)::BIGINT AS missed_units,
       if(sum(sls_ut_qn + missed) > 0, sum(missed) / sum(sls_ut_qn + missed), NULL) AS missed_share
FROM leveled
GROUP BY ALL

WITH sizes AS (
    SELECT style_id, size_id,
           sum(sls_ut_qn)::BIGINT AS units_sold,
           sum(sls_ut_qn_pred)::BIGINT AS demand_units,
           sum(sum(sls_ut_qn)) OVER (PARTITION BY style_id) AS all_sold,
           sum(sum(sls_ut_qn_pred)) OVER (PARTITION BY style_id) AS all_demand
    FROM ${store_estimate}
    WHERE style_id <> 'nan' AND size_id <> 'nan'
    GROUP BY style_id, size_id
)
SELECT style_id, size_id, units_sold, demand_units,
       if(all_sold > 0, units_sold / all_sold, NULL) AS sold_share,
       if(all_demand > 0, demand_units / all_demand, NULL) AS demand_share,
       all_sold > 0 AND all_demand > 0 AND demand_units * all_sold > units_sold * all_demand
           AS understated
FROM sizes

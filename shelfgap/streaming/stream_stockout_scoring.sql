WITH states AS (
    WITH daily_stock AS (SELECT * FROM main.daily_stock WHERE loaded_at < TIMESTAMP '2024-02-11')
    SELECT * FROM ${store_states}
), targets AS MATERIALIZED (
    WITH daily_stock AS (SELECT * FROM main.daily_stock WHERE loaded_at >= TIMESTAMP '2024-02-11')
    SELECT *, 0 AS scope, row_number() OVER () AS id
    FROM ${panel_prepare}
    WHERE inv_oh_ut_qn = 0 AND sls_ut_qn = 0
),
evidence AS ${comparable_rows},
series AS (SELECT DISTINCT store_num, sku, first_sale_date, max_units, true AS known FROM states)
SELECT post_date, store_num, sku, floorset,
       CASE WHEN known IS NULL THEN 'unscored'
            WHEN floorset = 'Newness' AND post_date < first_sale_date THEN 'prelaunch'
            ELSE coalesce(tier, 'default') END AS method,
       CASE WHEN known THEN least(if(method = tier, units, 0), max_units) END AS sls_ut_qn_pred,
       CASE WHEN known THEN if(method = tier, tier_probability, 1) END AS probability
FROM targets
LEFT JOIN series USING (store_num, sku)
LEFT JOIN ${first_tier_estimates} USING (id)

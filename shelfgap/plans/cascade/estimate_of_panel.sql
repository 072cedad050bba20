-- The rule-based estimate of the caller's table "panel", with the figures behind it.
WITH states AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ${states_of_panel}),
targets AS (SELECT * FROM states WHERE state = 'stockout'),
evidence AS ${comparable_rows}
SELECT *,
       CASE WHEN state = 'in_stock' THEN 'observed'
            WHEN state = 'outlier' THEN 'outlier'
            WHEN floorset = 'Newness' AND post_date < first_sale_date THEN 'prelaunch'
            ELSE coalesce(tier, 'default') END AS method,
       CASE WHEN state <> 'stockout' THEN sls_ut_qn
            ELSE least(if(method = tier, units, 0), max_units) END AS sls_ut_qn_pred,
       CASE WHEN state = 'stockout' THEN if(method = tier, tier_probability, 1) END AS probability
FROM states
LEFT JOIN ${first_tier_estimates} USING (id)
WHERE state <> 'neither'

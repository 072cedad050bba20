WITH states AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ${store_states}),
targets AS (SELECT * FROM states WHERE state = 'stockout'),
evidence AS (SELECT * FROM ${comparable_rows} WHERE is_earlier),
caps AS (
    SELECT t.id, max(s.sls_ut_qn) AS cap
    FROM targets t JOIN states s USING (store_num, sku)
    WHERE s.state = 'in_stock' AND s.post_date < t.post_date
    GROUP BY t.id
)
SELECT post_date, store_num, sku, floorset,
       CASE WHEN floorset = 'Newness' AND post_date < first_sale_date THEN 'prelaunch'
            ELSE coalesce(tier, 'default') END AS method,
       least(if(method = tier, units, 0), cap) AS sls_ut_qn_pred,
       if(method = tier, tier_probability, 1) AS probability,
       if(method = tier, n_rows, 0) AS n_history
FROM targets
LEFT JOIN ${first_tier_estimates} USING (id)
LEFT JOIN caps USING (id)

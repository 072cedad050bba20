WITH lengths AS (
    SELECT department_id, n_days,
           (sum(count(*)) OVER (PARTITION BY department_id ORDER BY n_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (restocked) AS n_restocked,
           count(*) FILTER (NOT restocked) AS n_censored
    FROM ${stockout_episodes} LEFT JOIN sku_info USING (sku)
    GROUP BY department_id, n_days
)
SELECT *,
       product(1 - n_restocked / at_risk) OVER (PARTITION BY department_id ORDER BY n_days)
           AS still_out
FROM lengths

WITH states AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ${store_states}),
targets AS (SELECT * FROM states WHERE state = 'in_stock'),
evidence AS (SELECT * FROM ${comparable_rows} WHERE NOT is_own_day),
tested AS (
    SELECT store_num, coalesce(tier, 'default') AS method, sls_ut_qn, coalesce(units, 0) AS estimate
    FROM targets LEFT JOIN ${first_tier_estimates} USING (id)
)
SELECT store_num, method,
       count(*) AS n_rows,
       count(*) FILTER (estimate = sls_ut_qn) AS n_hits,
       sum(sls_ut_qn)::BIGINT AS units_sold,
       sum(estimate)::BIGINT AS units_estimated,
       avg(abs(estimate - sls_ut_qn)) AS mae
FROM tested
GROUP BY ALL

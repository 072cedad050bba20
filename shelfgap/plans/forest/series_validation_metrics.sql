WITH pairs AS ${last_week_baseline},
classes AS (SELECT DISTINCT store_num, sku, unnest([actual, predicted]) AS class FROM pairs),
counts AS (
    SELECT store_num, sku, class,
           count(*) FILTER (actual = class) AS n_actual,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (actual = class AND predicted = class) AS hits
    FROM classes JOIN pairs USING (store_num, sku)
    GROUP BY ALL
)
SELECT store_num, sku,
       sum(n_actual)::BIGINT AS n_val,
       sum(hits)::BIGINT AS n_hits,
       n_hits / n_val AS accuracy,
       coalesce((n_val * n_hits - sum(n_actual * n_predicted))
                / nullif(n_val * n_val - sum(n_actual * n_predicted), 0), 1) AS kappa,
       avg(2 * hits / (n_actual + n_predicted)) AS f1_macro
FROM counts
GROUP BY store_num, sku

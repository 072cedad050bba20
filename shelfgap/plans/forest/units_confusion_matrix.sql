SELECT store_num, actual, predicted,
       count(*) AS n_days,
       count(*) / sum(count(*)) OVER (PARTITION BY store_num, actual) AS share_of_actual,
       count(*) / sum(count(*)) OVER (PARTITION BY store_num, predicted) AS share_of_predicted
FROM ${last_week_baseline}
GROUP BY store_num, actual, predicted

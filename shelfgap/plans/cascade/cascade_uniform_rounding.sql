SELECT post_date, store_num, sku, mean_units, sls_ut_qn_pred, probability,
       least(round_even(mean_units, 0)::BIGINT, max_units) AS uniform_pred,
       if(round_even(mean_units, 0) = 0, 1 - chance, chance) AS uniform_probability,
       uniform_pred <> sls_ut_qn_pred AS changed
FROM ${store_estimate}
WHERE method = 'style'

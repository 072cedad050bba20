WITH placed AS (
    SELECT * FROM daily_features WHERE str_country IS NOT NULL AND str_state IS NOT NULL
), needs AS (
    SELECT post_date, sku, str_country, str_state, store_num FROM placed WHERE ooo_flag = 'StockOut'
    EXCEPT
    SELECT post_date, sku, str_country, str_state, store_num FROM placed WHERE ooo_flag = 'Inv'
), donors AS (
    SELECT post_date, sku, str_country, str_state, store_num AS donor, inv_oh_ut_qn AS stock
    FROM placed
    WHERE ooo_flag = 'Inv' AND inv_oh_ut_qn >= 2
)
SELECT post_date, sku, str_country, str_state, store_num,
       count(DISTINCT donor) AS n_donors,
       first(donor ORDER BY stock DESC, donor) AS donor_store,
       max(stock) AS donor_stock
FROM needs LEFT JOIN donors USING (post_date, sku, str_country, str_state)
GROUP BY ALL

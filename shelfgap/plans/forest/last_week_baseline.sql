-- Each in-stock day's units beside those of the same series seven days earlier.
WITH days AS (
    SELECT store_num, sku, post_date, max(sls_ut_qn) AS units
    FROM daily_features
    WHERE ooo_flag = 'Inv'
    GROUP BY ALL
)
SELECT store_num, sku, today.units AS actual, earlier.units AS predicted
FROM days today JOIN days earlier USING (store_num, sku)
WHERE earlier.post_date = today.post_date - 7

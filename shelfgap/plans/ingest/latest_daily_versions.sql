-- The latest version of each series-day of the daily export.
SELECT post_date, store_num, sku, days_to_eol, inv_oh_ut_qn, sls_ut_qn, loaded_at
FROM ${dated_daily_stock}
WHERE post_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_date, store_num, sku
    ORDER BY loaded_at DESC, sls_ut_qn DESC,
             inv_oh_ut_qn DESC NULLS LAST, days_to_eol DESC NULLS LAST
) = 1

WITH target AS MATERIALIZED ${latest_daily_versions},
merged AS MATERIALIZED ${daily_drop_merge},
old AS (WITH days AS (FROM target) FROM ${missed_units_of_days}),
new AS (WITH days AS (FROM merged) FROM ${missed_units_of_days})
SELECT post_date, store_num, sku, old.units AS old_units, new.units AS new_units,
       CASE WHEN old_units IS NULL THEN 'added'
            WHEN new_units IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change_type,
       action
FROM merged
LEFT JOIN old USING (post_date, store_num, sku)
LEFT JOIN new USING (post_date, store_num, sku)
WHERE old_units IS DISTINCT FROM new_units

-- Each row of the caller's table "targets" paired with every comparable in-stock row.
SELECT t.id, m.turn, m.tier, m.post_date, m.sls_ut_qn,
       m.post_date < t.post_date AS is_earlier,
       m.post_date = t.post_date AND m.sku = t.sku AS is_own_day
FROM targets t
JOIN ${tier_members} m USING (scope, store_num, style_id, dayofweek_nm, floorset)
WHERE coalesce(m.size_id = t.size_id, true) AND coalesce(m.color_id = t.color_id, true)

-- The rule-based estimate with each store taken as a whole, and ids as numbers.
WITH panel AS (SELECT *, 0 AS scope FROM ${panel_prepare})
SELECT *, state = 'stockout' AS is_out, if(is_out, sls_ut_qn_pred, 0) AS missed
FROM ${estimate_of_panel}

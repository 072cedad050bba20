WITH by_newness AS (SELECT *, unnest([14, 21, 28]) AS newness_days FROM ${panel_prepare}),
by_setting AS (SELECT *, unnest([15, 30, 45]) AS eol_days FROM by_newness),
panel AS (
    SELECT * REPLACE (
               CASE WHEN days_to_eol <= eol_days THEN 'EOL'
                    WHEN days_started > newness_days AND days_to_eol > eol_days THEN 'Carryover'
                    WHEN days_started <= newness_days + 1 THEN 'Newness'
                    ELSE '' END AS floorset),
           100 * newness_days + eol_days AS scope
    FROM by_setting
)
SELECT newness_days, eol_days, method,
       count(*) AS stockout_rows,
       sum(sls_ut_qn_pred)::BIGINT AS missed_units,
       avg(probability) AS mean_probability
FROM ${estimate_of_panel}
WHERE state = 'stockout'
GROUP BY ALL

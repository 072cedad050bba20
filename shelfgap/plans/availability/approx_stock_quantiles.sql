WITH measured AS (
    SELECT store_num, unnest(['stock', 'sold']) AS measure,
           unnest([inv_oh_ut_qn, sls_ut_qn]) AS units
    FROM daily_stock
    WHERE inv_oh_ut_qn > 0
), sorted AS (
    SELECT store_num, measure, unnest([500, 900, 990, 999]) AS permille,
           count(*) AS n_rows, list(units ORDER BY units) AS rising
    FROM measured
    GROUP BY GROUPING SETS ((store_num, measure), (measure))
)
SELECT store_num, measure, permille, n_rows, rising[(n_rows * permille + 999) // 1000] AS units
FROM sorted

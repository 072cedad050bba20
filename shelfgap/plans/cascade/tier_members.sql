-- Each in-stock row of the caller's table "states", once for every tier group that it belongs to.
WITH in_stock AS (SELECT * FROM states WHERE state = 'in_stock')
SELECT 1 AS turn, 'exact' AS tier, * FROM in_stock
UNION ALL
SELECT 2, 'any_color', * REPLACE (NULL AS color_id) FROM in_stock
UNION ALL
SELECT 3, 'style', * REPLACE (NULL AS color_id, NULL AS size_id) FROM in_stock
UNION ALL
SELECT 4, 'prior_floorset', * REPLACE (if(floorset = 'Newness', 'Carryover', 'EOL') AS floorset)
FROM in_stock
WHERE in_stock.floorset IN ('Newness', 'Carryover')

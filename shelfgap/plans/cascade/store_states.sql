-- The panel's states, with each store taken as a whole.
WITH panel AS (SELECT *, 0 AS scope FROM ${panel_prepare})
SELECT * FROM ${states_of_panel}

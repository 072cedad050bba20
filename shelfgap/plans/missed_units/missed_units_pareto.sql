WITH ranked AS (
    SELECT sku,
           sum(missed)::BIGINT AS missed_units,
           count(DISTINCT store_num) AS n_stores,
           row_number() OVER worst_first AS position,
           sum(sum(missed)) OVER worst_first AS so_far,
           sum(sum(missed)) OVER () AS total
    FROM ${store_estimate}
    WHERE is_out
    GROUP BY sku
    HAVING missed_units > 0
    WINDOW worst_first AS (ORDER BY sum(missed) DESC, sku)
)
SELECT sku, missed_units, n_stores, position, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - missed_units) < 80 * total THEN 'A'
            WHEN 100 * (so_far - missed_units) < 95 * total THEN 'B'
            ELSE 'C' END AS band
FROM ranked

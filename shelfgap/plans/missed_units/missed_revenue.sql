WITH priced AS (
    SELECT *, (
        SELECT price_cents FROM selling_prices p
        WHERE p.store_num = d.store_num AND p.sku = d.sku AND price_cents > 0
          AND valid_from <= post_date AND (valid_to IS NULL OR post_date <= valid_to)
        ORDER BY valid_from DESC, loaded_at DESC, price_cents
        LIMIT 1
    ) AS price
    FROM (
        SELECT store_num, sku, post_date, max(missed) AS units
        FROM ${store_estimate} WHERE is_out GROUP BY ALL
    ) d
), valued AS (
    SELECT store_num, sku, start_date, end_date, missed_units,
           sum(units * price)::BIGINT AS missed_cents,
           count(*) FILTER (price IS NULL) AS unpriced_days,
           coalesce(sum(units) FILTER (price IS NULL), 0)::BIGINT AS unpriced_units
    FROM ${missed_units_by_outage}
    JOIN priced USING (store_num, sku)
    WHERE post_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (ORDER BY missed_cents DESC NULLS LAST, store_num, sku, start_date)
           AS position
FROM valued

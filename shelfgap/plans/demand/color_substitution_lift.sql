WITH described AS (
    SELECT DISTINCT * FROM daily_features
    WHERE style_id IS NOT NULL AND color_id IS NOT NULL AND size_id IS NOT NULL
), in_stock AS (
    SELECT style_id, store_num, sku, greatest(sls_ut_qn, 0) AS units,
           EXISTS (
               SELECT 1 FROM described other
               WHERE other.ooo_flag = 'StockOut' AND other.post_date = this.post_date
                 AND other.store_num = this.store_num AND other.style_id = this.style_id
                 AND other.size_id = this.size_id AND other.color_id <> this.color_id
           ) AS exposed
    FROM described this
    WHERE ooo_flag = 'Inv'
), series AS (
    SELECT style_id,
           count(*) FILTER (exposed) AS n,
           sum(units) FILTER (exposed) AS sold,
           avg(units) FILTER (NOT exposed) AS usual
    FROM in_stock
    GROUP BY style_id, store_num, sku
    HAVING bool_or(exposed) AND NOT bool_and(exposed)
)
SELECT style_id, count(*) AS n_series, sum(n)::BIGINT AS exposed_rows,
       sum(sold)::BIGINT AS exposed_units, sum(n * usual) AS expected_units,
       exposed_units / nullif(expected_units, 0) AS lift
FROM series
GROUP BY style_id

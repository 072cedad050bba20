SELECT *,
       store_num IN (
           SELECT store_num::VARCHAR FROM daily_stock WHERE loaded_at >= TIMESTAMP '2024-03-17'
       ) AS refreshed
FROM ${cascade_estimate}

-- Per target, the uncapped estimate of the first tier in the caller's table "evidence".
WITH profiles AS (
    SELECT id, turn, tier,
           count(*) AS n_rows,
           sum(sls_ut_qn) / count(*) AS mean_units,
           count(DISTINCT post_date) FILTER (sls_ut_qn > 0) / count(DISTINCT post_date) AS chance
    FROM evidence
    GROUP BY id, turn, tier
)
SELECT id, tier, n_rows, mean_units, chance,
       if(tier = 'style', trunc(mean_units), round_even(mean_units, 0))::BIGINT AS units,
       if(tier <> 'style' AND units = 0, 1 - chance, chance) AS tier_probability
FROM profiles
QUALIFY turn = min(turn) OVER (PARTITION BY id)

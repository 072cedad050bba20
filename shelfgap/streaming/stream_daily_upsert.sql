SELECT * EXCLUDE (loaded_at), loaded_at::DATE - post_date AS lag_days
FROM ${latest_daily_versions}

SELECT * EXCLUDE (active_days, session_count) FROM {{user_features}}

SELECT
    task_id,
    user_level,
    row_number() OVER (PARTITION BY task_id ORDER BY user_count DESC, user_level)::INTEGER AS rank,
    user_count,
    100 * user_count / sum(user_count) OVER (PARTITION BY task_id) AS share_pct
FROM {{user_profile_job}}

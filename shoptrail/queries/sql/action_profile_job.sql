SELECT task_id, user_level, count(*) AS user_count, 0::DOUBLE AS avg_spend
FROM {{task_parameters}}, {{user_features_from_actions}}
WHERE valid AND task_type = 'PROFILE'
GROUP BY task_id, user_level

-- Every number of the seven result tables, for every valid task in raw mode.
WITH actions AS MATERIALIZED {{prepare_actions_job}}, users AS MATERIALIZED {{derive_users}}
FROM {{session_task_numbers}}
UNION ALL
SELECT
    task_id, unnest(['session_random_extract', 'session_detail']), session_id,
    unnest(['seconds', 'rows']), unnest([date_diff('second', start_time, end_time), action_count])
FROM {{task_samples}}
UNION ALL
SELECT
    task_id, 'user_level_stat', user_level,
    unnest(['user_count', 'avg_spend']), unnest([user_count, avg_spend])
FROM {{user_profile_job}}
UNION ALL
SELECT
    task_id, 'product_association', rank || ':' || antecedent || '=>' || consequent,
    unnest(['support', 'confidence', 'lift']), unnest([support, confidence, lift])
FROM {{association_job}}

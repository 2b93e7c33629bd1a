WITH actions AS {{prepare_actions_job}}
FROM {{task_top_categories}}
WHERE task_id IN (SELECT task_id FROM {{task_parameters}} WHERE task_type = 'TOP10')

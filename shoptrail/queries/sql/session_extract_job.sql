WITH actions AS {{clean_actions}}
SELECT * EXCLUDE (action_count) FROM {{task_samples}}

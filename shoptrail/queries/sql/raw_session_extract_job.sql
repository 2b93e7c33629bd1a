WITH actions AS {{prepare_actions_job}}
SELECT * EXCLUDE (action_count), action_count AS detail_rows FROM {{task_samples}}

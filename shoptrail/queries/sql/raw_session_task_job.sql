WITH actions AS MATERIALIZED {{prepare_actions_job}}, users AS MATERIALIZED {{derive_users}}
FROM {{session_task_numbers}}
WHERE task_id IN (SELECT task_id FROM {{task_parameters}} WHERE task_type = 'SESSION')

-- Each session task's counters, over the relations "actions" and "users".
WITH measured AS (
    FROM (SELECT task_id FROM {{task_parameters}} WHERE valid AND task_type = 'SESSION')
    LEFT JOIN {{selected_sessions}} USING (task_id)
)
FROM {{histogram_counters}}

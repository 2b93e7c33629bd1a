-- The measured sessions of each session task, over the relations "actions" and "users".
SELECT
    task_id,
    session_id,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(DISTINCT page_id) AS step_length,
    count(*) AS action_count
FROM {{actions_in_cohort}}
WHERE kept
GROUP BY task_id, session_id

SELECT session_id, action_time, page_id
FROM {{clean_actions}}
WHERE session_id IS NOT NULL AND page_id IS NOT NULL

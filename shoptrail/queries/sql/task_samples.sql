-- The summaries of the sessions that each sampling task draws from the relation "actions".
WITH drawn AS (
    SELECT task_id, session_id
    FROM (
        SELECT DISTINCT task_id, extract_number, session_id
        FROM {{actions_in_period}}
        WHERE task_type = 'RANDOM' AND session_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY md5('42:' || session_id), session_id)
        <= extract_number
)
SELECT task_id, session_id, start_time, end_time, search_keywords, click_category_ids, action_count
FROM drawn JOIN {{summarised_sessions}} USING (session_id)

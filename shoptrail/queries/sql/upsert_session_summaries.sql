WITH stored_log AS {{clean_actions}},
delivered AS (SELECT * EXCLUDE (file_name, line_no) FROM {{load_action_files}}),
actions AS (FROM stored_log UNION ALL (FROM delivered EXCEPT FROM stored_log))
SELECT
    *,
    CASE
        WHEN NOT EXISTS (FROM stored_log AS o WHERE o.session_id = s.session_id) THEN 'inserted'
        WHEN EXISTS (FROM delivered AS d WHERE d.session_id = s.session_id) THEN 'updated'
        ELSE 'kept'
    END AS change
FROM {{summarised_sessions}} AS s

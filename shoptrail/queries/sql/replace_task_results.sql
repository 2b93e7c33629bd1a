WITH actions AS (
    FROM {{clean_actions}} UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM {{load_action_files}}
),
finished AS (SELECT task_id FROM analysis_tasks WHERE trim(status, ' ') = 'FINISHED')
SELECT *, 1 AS run_no FROM {{session_extract_job}} SEMI JOIN finished USING (task_id)
UNION ALL
SELECT * EXCLUDE (action_count), 2 FROM {{task_samples}} ANTI JOIN finished USING (task_id)

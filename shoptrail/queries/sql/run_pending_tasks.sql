WITH stored_rows AS (
    SELECT task_id FROM {{session_stats_job}}
    UNION ALL SELECT task_id FROM {{top_categories_job}}
    UNION ALL SELECT task_id FROM {{page_conversion_job}}
    UNION ALL SELECT task_id FROM {{session_extract_job}}
    UNION ALL SELECT task_id FROM {{session_detail_job}}
    UNION ALL SELECT task_id FROM {{user_profile_job}}
    UNION ALL SELECT task_id FROM {{association_job}}
)
SELECT
    task_id,
    p.task_type,
    trim(t.status, ' ') IS DISTINCT FROM 'FINISHED' AS ran,
    if(ran AND NOT valid, 'FAILED', 'FINISHED') AS status,
    if(ran, coalesce(n, 0), 0) AS result_rows
FROM analysis_tasks AS t
JOIN {{task_parameters}} AS p USING (task_id)
LEFT JOIN (SELECT task_id, count(*) AS n FROM stored_rows GROUP BY task_id) USING (task_id)

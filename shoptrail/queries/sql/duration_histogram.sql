WITH stats AS (SELECT 0 AS task_id, * FROM {{session_stats}})
SELECT * EXCLUDE (task_id, share_pct) FROM {{duration_rows}}

WITH stats AS {{session_stats_job}}
FROM {{duration_rows}}

WITH stats AS {{session_stats_job}}
FROM {{step_rows}}

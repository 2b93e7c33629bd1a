SELECT session_id FROM {{session_metrics}} ORDER BY md5('42:' || session_id), session_id LIMIT 100

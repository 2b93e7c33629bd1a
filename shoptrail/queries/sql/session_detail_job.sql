SELECT task_id, a.* FROM {{flattened_actions}} AS a JOIN {{session_extract_job}} USING (session_id)

FROM {{flattened_actions}} SEMI JOIN {{sample_sessions}} USING (session_id)

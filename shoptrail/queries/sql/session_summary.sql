FROM {{session_summaries}} SEMI JOIN {{sample_sessions}} USING (session_id)

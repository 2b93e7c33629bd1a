FROM {{clean_actions}} SEMI JOIN {{filter_users}} USING (user_id)

WITH actions AS (FROM {{clean_actions}} SEMI JOIN user_info USING (user_id))
FROM {{overall_counters}}

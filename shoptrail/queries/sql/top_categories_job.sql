WITH actions AS {{clean_actions}}
FROM {{task_top_categories}}

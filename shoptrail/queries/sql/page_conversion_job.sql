WITH actions AS {{clean_actions}}
FROM {{task_conversion}}

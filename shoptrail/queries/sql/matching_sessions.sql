WITH actions AS {{clean_actions}}
FROM {{watched_sessions}}

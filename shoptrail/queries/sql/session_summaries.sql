WITH actions AS {{clean_actions}}
FROM {{summarised_sessions}}

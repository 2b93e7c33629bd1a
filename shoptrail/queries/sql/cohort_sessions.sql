WITH actions AS {{clean_actions}}, users AS {{clean_users}}
FROM {{selected_sessions}}

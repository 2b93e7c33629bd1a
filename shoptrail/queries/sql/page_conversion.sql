WITH actions AS {{clean_actions}}
FROM {{checkout_conversion}}

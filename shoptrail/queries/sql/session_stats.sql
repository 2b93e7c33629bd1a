WITH actions AS {{clean_actions}}
FROM {{overall_counters}}

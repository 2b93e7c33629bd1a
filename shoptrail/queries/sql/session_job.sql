WITH selected AS (WITH actions AS {{cohort_actions}} FROM {{watched_sessions}}),
actions AS (FROM selected)
FROM {{overall_counters}}

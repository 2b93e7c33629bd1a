-- The sixteen counters over all sessions of the relation "actions", as exactly one row.
WITH measured AS (FROM (SELECT 0 AS task_id) LEFT JOIN {{summarised_sessions}} ON TRUE)
SELECT * EXCLUDE (task_id) FROM {{histogram_counters}}

WITH scoped AS (SELECT 'all' AS scope, * FROM {{clean_events}})
SELECT * EXCLUDE (scope) REPLACE (total_spend::DOUBLE AS total_spend) FROM {{tiered_users}}

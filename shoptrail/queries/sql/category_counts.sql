WITH scoped AS (SELECT 'all' AS scope, * FROM {{clean_actions}})
SELECT * EXCLUDE (scope, rank) FROM {{ranked_categories}}

WITH scoped AS (SELECT 'all' AS scope, * FROM {{filter_dates}})
SELECT * EXCLUDE (scope) FROM {{ranked_categories}} WHERE rank <= 10

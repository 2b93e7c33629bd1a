WITH scoped AS (SELECT date AS scope, * FROM {{clean_actions}} WHERE date IS NOT NULL)
SELECT scope AS date, * EXCLUDE (scope) FROM {{ranked_categories}} WHERE rank <= 10

-- The ten first categories of each session or top-ten task, over the relation "actions".
WITH scoped AS (
    SELECT task_id AS scope, * FROM {{actions_in_period}} WHERE task_type IN ('SESSION', 'TOP10')
)
SELECT scope AS task_id, * EXCLUDE (scope) FROM {{ranked_categories}} WHERE rank <= 10

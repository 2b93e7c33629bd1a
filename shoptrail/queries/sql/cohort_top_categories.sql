WITH actions AS {{clean_actions}}, users AS {{clean_users}},
own AS (
    WITH scoped AS (SELECT task_id AS scope, * FROM {{actions_in_cohort}} WHERE kept)
    FROM {{ranked_categories}}
),
overall AS (WITH scoped AS (SELECT 'all' AS scope, * FROM actions) FROM {{ranked_categories}})
SELECT own.scope AS task_id, own.* EXCLUDE (scope), overall.rank AS overall_rank
FROM own JOIN overall USING (category_id)
WHERE own.rank <= 10

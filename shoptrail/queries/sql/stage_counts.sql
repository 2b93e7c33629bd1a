WITH actions AS MATERIALIZED {{prepare_actions_job}}, users AS MATERIALIZED {{derive_users}},
own AS (
    SELECT task_id, count(*) AS in_cohort, count(*) FILTER (kept) AS in_session
    FROM {{actions_in_cohort}}
    GROUP BY task_id
)
SELECT
    task_id,
    unnest(['raw', 'valid', 'users', 'cohort', 'matched']) AS stage,
    unnest([
        (SELECT count(*) FROM shop_events), (SELECT count(*) FROM actions), (SELECT count(*) FROM users),
        coalesce(in_cohort, 0), coalesce(in_session, 0)
    ]) AS row_count
FROM {{task_parameters}} LEFT JOIN own USING (task_id)
WHERE valid AND task_type = 'SESSION'

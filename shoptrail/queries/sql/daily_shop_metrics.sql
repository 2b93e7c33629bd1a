WITH dated AS (SELECT *, event_time::DATE AS day FROM {{clean_events}} WHERE event_time IS NOT NULL),
activity AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM dated
)
SELECT
    day,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_session) AS sessions,
    (SELECT count(DISTINCT a.user_id) FROM activity AS a WHERE a.first_day = d.day) AS new_users,
    (SELECT count(DISTINCT a.user_id) FROM activity AS a WHERE a.day BETWEEN d.day - 6 AND d.day) AS users_7d
FROM dated AS d
GROUP BY day

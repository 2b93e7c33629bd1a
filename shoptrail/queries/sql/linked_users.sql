WITH RECURSIVE seen AS MATERIALIZED (
    SELECT DISTINCT user_id, user_session FROM {{clean_events}} WHERE user_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM seen AS a JOIN seen AS b USING (user_session)
),
reachable AS (
    SELECT user_id, user_id AS origin FROM seen
    UNION
    SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY user_id

WITH scoped AS (
    SELECT date_trunc('month', event_time)::DATE AS scope, * FROM {{clean_events}} WHERE event_time IS NOT NULL
),
tiers AS {{tiered_users}},
earlier AS (SELECT user_id, (scope + INTERVAL 1 MONTH)::DATE AS month, user_level FROM tiers),
later AS (SELECT user_id, scope AS month, user_level FROM tiers)
SELECT
    month,
    coalesce(earlier.user_level, 'inactive') AS from_level,
    coalesce(later.user_level, 'inactive') AS to_level,
    count(*) AS user_count
FROM earlier FULL JOIN later USING (user_id, month)
WHERE month IN (SELECT month FROM earlier INTERSECT SELECT month FROM later)
GROUP BY ALL

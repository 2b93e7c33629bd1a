WITH scoped AS (SELECT 'all' AS scope, * FROM {{clean_events}})
SELECT user_level, count(*) AS user_count, round(sum(total_spend * 100) / count(*)) / 100 AS avg_spend
FROM {{tiered_users}}
GROUP BY user_level

SELECT
    user_level,
    category,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    (count(*) / sum(count(*)) OVER (PARTITION BY user_level))
        / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS affinity
FROM {{clean_events}} JOIN {{user_features}} USING (user_id)
WHERE event_type = 'purchase'
GROUP BY user_level, category

SELECT
    user_id,
    list(DISTINCT category ORDER BY category) AS items,
    count(DISTINCT category)::INTEGER AS item_count
FROM {{clean_events}}
WHERE event_type = 'purchase' AND user_id IS NOT NULL
GROUP BY user_id
HAVING item_count >= 2

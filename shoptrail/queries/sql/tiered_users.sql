-- Totals and tier for each user and "scope" of the events in the relation "scoped".
SELECT
    scope,
    user_id,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_spend,
    count(DISTINCT event_time::DATE) AS active_days,
    count(DISTINCT user_session) AS session_count,
    CASE
        WHEN purchase_count >= 5 AND total_spend >= 100 THEN 'vip'
        WHEN purchase_count >= 2 THEN 'high_value'
        WHEN purchase_count = 0 AND cart_count >= 1 THEN 'potential'
        WHEN purchase_count = 0 AND view_count >= 3 THEN 'regular'
        ELSE 'silent'
    END AS user_level
FROM scoped
WHERE user_id IS NOT NULL
GROUP BY scope, user_id

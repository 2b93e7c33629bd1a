WITH timed AS (FROM {{clean_events}} WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
seen AS (FROM timed WHERE event_type = 'view'),
carts AS (
    FROM timed AS c
    SEMI JOIN seen AS v
        ON v.user_session = c.user_session AND v.category = c.category AND v.event_time <= c.event_time
    WHERE c.event_type = 'cart'
),
purchases AS (
    FROM timed AS p
    SEMI JOIN carts AS c
        ON c.user_session = p.user_session AND c.category = p.category AND c.event_time <= p.event_time
    WHERE p.event_type = 'purchase'
)
SELECT
    category,
    count(DISTINCT user_session) FILTER (event_type = 'view') AS viewed,
    count(DISTINCT user_session) FILTER (event_type = 'cart') AS carted,
    count(DISTINCT user_session) FILTER (event_type = 'purchase') AS purchased,
    carted / viewed AS cart_rate,
    purchased / nullif(carted, 0) AS purchase_rate
FROM (FROM seen UNION ALL FROM carts UNION ALL FROM purchases)
GROUP BY category

WITH priced AS (
    FROM {{clean_events}} WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
    FROM (SELECT product_id, event_time AS valid_from, max(price) AS price FROM priced GROUP BY ALL)
    QUALIFY price IS DISTINCT FROM previous_price
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT
    product_id, valid_from, valid_to, periods.price, previous_price,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM periods JOIN priced USING (product_id)
WHERE event_time >= valid_from AND (event_time < valid_to OR valid_to IS NULL)
GROUP BY ALL

WITH typed AS {{clean_events}}
SELECT c.user_id, c.product_id, c.event_time AS cart_time, max(c.price) AS price
FROM typed AS c
ANTI JOIN (FROM typed WHERE event_type = 'purchase') AS p
    ON p.user_id = c.user_id AND p.product_id = c.product_id
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
WHERE c.event_type = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL
    AND c.event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM typed)
GROUP BY c.user_id, c.product_id, c.event_time

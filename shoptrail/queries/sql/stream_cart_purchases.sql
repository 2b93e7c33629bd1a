WITH typed AS {{clean_events}}
SELECT DISTINCT
    user_id,
    product_id,
    c.event_time AS cart_time,
    p.event_time AS purchase_time,
    date_diff('second', c.event_time, p.event_time) AS wait_seconds
FROM typed AS c JOIN typed AS p USING (user_id, product_id)
WHERE c.event_type = 'cart' AND p.event_type = 'purchase' AND wait_seconds BETWEEN 0 AND 86400

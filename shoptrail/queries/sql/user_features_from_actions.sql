SELECT
    user_id,
    count(DISTINCT page_id) AS view_count,
    count(*) FILTER (len(order_product_ids) > 0) AS cart_count,
    count(*) FILTER (len(pay_product_ids) > 0) AS purchase_count,
    0::DOUBLE AS total_spend,
    CASE
        WHEN purchase_count >= 5 THEN 'vip'
        WHEN purchase_count >= 2 THEN 'high_value'
        WHEN purchase_count = 0 AND cart_count >= 1 THEN 'potential'
        WHEN purchase_count = 0 AND view_count >= 3 THEN 'regular'
        ELSE 'silent'
    END AS user_level
FROM {{clean_actions}}
WHERE user_id IS NOT NULL
GROUP BY user_id

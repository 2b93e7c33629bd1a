-- The actions as they are exported: -1 for no click, and lists as text.
SELECT
    user_id,
    session_id,
    page_id,
    action_time,
    search_keyword,
    coalesce(click_category_id, '-1') AS click_category_id,
    coalesce(click_product_id, -1) AS click_product_id,
    coalesce(array_to_string(order_category_ids, ','), '') AS order_category_ids,
    coalesce(array_to_string(order_product_ids, ','), '') AS order_product_ids,
    coalesce(array_to_string(pay_category_ids, ','), '') AS pay_category_ids,
    coalesce(array_to_string(pay_product_ids, ','), '') AS pay_product_ids
FROM {{clean_actions}}

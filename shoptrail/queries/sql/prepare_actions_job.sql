SELECT
    date, user_id, session_id, folded AS page_id, action_time, search_keyword, click_category_id,
    if(click_category_id IS NULL, NULL, folded) AS click_product_id,
    order_category_ids,
    [folded::VARCHAR FOR c IN order_category_ids] AS order_product_ids,
    pay_category_ids,
    [folded::VARCHAR FOR c IN pay_category_ids] AS pay_product_ids,
    city_id
FROM (SELECT *, (abs(coalesce(page_id, 0)::HUGEINT) % 200 + 1)::BIGINT AS folded FROM {{events_to_actions}})

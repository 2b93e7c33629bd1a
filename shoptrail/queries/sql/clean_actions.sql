SELECT
    CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d-\d\d') AND trim(date, ' ') >= '0001'
        THEN try_strptime(trim(date, ' '), '%Y-%m-%d')::DATE END AS date,
    user_id,
    nullif(trim(session_id, ' '), '') AS session_id,
    page_id,
    CASE WHEN regexp_full_match(trim(action_time, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND trim(action_time, ' ') >= '0001'
        THEN try_strptime(trim(action_time, ' '), '%Y-%m-%d %H:%M:%S') END AS action_time,
    nullif(trim(search_keyword, ' '), '') AS search_keyword,
    nullif(nullif(trim(click_category_id, ' '), ''), '-1') AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    [trim(i, ' ') FOR i IN string_split(coalesce(order_category_ids, ''), ',') IF trim(i, ' ') <> '']
        AS order_category_ids,
    [trim(i, ' ') FOR i IN string_split(coalesce(order_product_ids, ''), ',') IF trim(i, ' ') <> '']
        AS order_product_ids,
    [trim(i, ' ') FOR i IN string_split(coalesce(pay_category_ids, ''), ',') IF trim(i, ' ') <> '']
        AS pay_category_ids,
    [trim(i, ' ') FOR i IN string_split(coalesce(pay_product_ids, ''), ',') IF trim(i, ' ') <> '']
        AS pay_product_ids,
    city_id
FROM visit_actions

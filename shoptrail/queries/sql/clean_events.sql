SELECT
    CASE WHEN regexp_full_match(trim(event_time, ' ')[:19], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND trim(event_time, ' ') >= '0001'
        THEN try_strptime(trim(event_time, ' ')[:19], '%Y-%m-%d %H:%M:%S') END AS event_time,
    nullif(trim(event_type, ' '), '') AS event_type,
    product_id,
    category_id,
    nullif(trim(category_code, ' '), '') AS category_code,
    nullif(trim(brand, ' '), '') AS brand,
    price,
    user_id,
    nullif(trim(user_session, ' '), '') AS user_session,
    category
FROM {{label_categories}}

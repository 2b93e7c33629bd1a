WITH kept AS (
    SELECT
        *,
        trim(event_time, ' ') AS stamp,
        trim(event_type, ' ') AS kind,
        [p::VARCHAR FOR p IN [product_id] IF p IS NOT NULL] AS products
    FROM {{label_categories}}
    WHERE user_id IS NOT NULL AND trim(event_time, ' ') <> ''
)
SELECT
    CASE WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d') AND stamp >= '0001'
        THEN try_strptime(stamp[:10], '%Y-%m-%d')::DATE END AS date,
    user_id,
    nullif(trim(user_session, ' '), '') AS session_id,
    product_id AS page_id,
    CASE WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND stamp >= '0001'
        THEN try_strptime(stamp[:19], '%Y-%m-%d %H:%M:%S') END AS action_time,
    NULL::VARCHAR AS search_keyword,
    if(kind = 'view', category, NULL) AS click_category_id,
    if(kind = 'view', product_id, NULL) AS click_product_id,
    if(kind = 'cart', [category], []) AS order_category_ids,
    if(kind = 'cart', products, []) AS order_product_ids,
    if(kind = 'purchase', [category], []) AS pay_category_ids,
    if(kind = 'purchase', products, []) AS pay_product_ids,
    (abs(user_id::HUGEINT) % 10 + 1)::BIGINT AS city_id
FROM kept

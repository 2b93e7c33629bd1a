WITH delivered AS MATERIALIZED {{delivered_events}}
SELECT file_name, line_no, typed.*
FROM delivered AS d, LATERAL (
    WITH shop_events AS (
        SELECT
            d.event_time, d.event_type, d.product_id, d.category_id, d.category_code, d.brand,
            d.price, d.user_id, d.user_session
    )
    FROM {{clean_events}}
) AS typed

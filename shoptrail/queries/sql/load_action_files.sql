WITH lines AS (FROM action_lines),
good AS MATERIALIZED (
    FROM {{csv_records}}
    WHERE len(field) = 13 AND text <> 'date,user_id,session_id,page_id,action_time,search_keyword,'
        || 'click_category_id,click_product_id,order_category_ids,order_product_ids,'
        || 'pay_category_ids,pay_product_ids,city_id'
)
SELECT file_name, line_no, typed.*
FROM good, LATERAL (
    WITH visit_actions AS (
        SELECT
            field[1] AS date, number[2] AS user_id, field[3] AS session_id, number[4] AS page_id,
            field[5] AS action_time, field[6] AS search_keyword, field[7] AS click_category_id,
            number[8] AS click_product_id, field[9] AS order_category_ids,
            field[10] AS order_product_ids, field[11] AS pay_category_ids,
            field[12] AS pay_product_ids, number[13] AS city_id
    )
    FROM {{clean_actions}}
) AS typed

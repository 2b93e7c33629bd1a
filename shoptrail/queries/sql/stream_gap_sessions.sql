WITH timed AS (SELECT *, action_time AS moment FROM {{clean_actions}})
SELECT
    user_id,
    min(moment) AS start_time,
    max(moment) AS end_time,
    count(*) AS action_count,
    count(*) FILTER (len(order_product_ids) > 0) AS order_rows,
    count(*) FILTER (len(pay_product_ids) > 0) AS pay_rows
FROM {{numbered_visits}}
GROUP BY user_id, visit_no

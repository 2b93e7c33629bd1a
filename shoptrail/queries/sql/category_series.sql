SELECT
    task_id,
    category_id,
    rank,
    unnest(['Clicks', 'Orders', 'Payments']) AS series,
    unnest([click_count, order_count, pay_count]) AS value
FROM {{top_categories_job}}

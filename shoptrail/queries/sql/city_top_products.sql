WITH scoped AS (
    SELECT
        city_id AS scope,
        click_product_id::VARCHAR AS click_category_id,
        order_product_ids AS order_category_ids,
        pay_product_ids AS pay_category_ids
    FROM {{clean_actions}}
    WHERE city_id IS NOT NULL
)
SELECT scope AS city_id, category_id AS product_id, rank, click_count, order_count, pay_count
FROM {{ranked_categories}}
WHERE rank <= 10

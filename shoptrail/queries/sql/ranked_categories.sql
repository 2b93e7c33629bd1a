-- All categories, counted and ranked within each "scope" of the actions in the relation "scoped".
WITH mentions AS (
    SELECT scope, click_category_id AS category_id, 'click' AS kind FROM scoped
    UNION ALL SELECT scope, unnest(order_category_ids), 'order' FROM scoped
    UNION ALL SELECT scope, unnest(pay_category_ids), 'pay' FROM scoped
),
counts AS (
    SELECT
        scope,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM mentions
    WHERE category_id IS NOT NULL
    GROUP BY scope, category_id
)
SELECT
    scope,
    category_id,
    row_number() OVER (
        PARTITION BY scope ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INTEGER AS rank,
    click_count,
    order_count,
    pay_count
FROM counts

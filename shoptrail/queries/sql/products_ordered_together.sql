WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS order_no, list_distinct(order_product_ids) AS items
    FROM {{clean_actions}}
    WHERE len(order_product_ids) > 0
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n
    FROM (SELECT order_no, unnest(items) AS product FROM baskets)
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS pair_orders,
    a.n AS orders_a,
    b.n AS orders_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
FROM entries AS a JOIN entries AS b ON a.order_no = b.order_no AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING count(*) >= 2

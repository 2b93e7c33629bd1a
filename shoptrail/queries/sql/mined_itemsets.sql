-- Itemsets grown one item at a time, down to the support in the relation "threshold".
WITH RECURSIVE baskets AS MATERIALIZED {{purchase_baskets}},
needed AS (SELECT (SELECT min_support FROM threshold) * count(*) AS baskets FROM baskets),
holders AS MATERIALIZED (
    SELECT item, list(user_id) AS owners
    FROM (SELECT user_id, unnest(items) AS item FROM baskets)
    GROUP BY item
    HAVING count(*) >= (FROM needed)
),
grown AS (
    SELECT [item] AS items, owners FROM holders
    UNION ALL
    SELECT list_append(g.items, h.item), list_intersect(g.owners, h.owners) AS common
    FROM grown AS g JOIN holders AS h ON h.item > g.items[-1]
    WHERE len(common) >= greatest((FROM needed), 1)
)
SELECT
    items,
    len(items)::INTEGER AS item_count,
    len(owners) AS freq,
    (SELECT count(*) FROM baskets) AS basket_count
FROM grown

WITH bought AS (
    SELECT string_split(category, '.') AS levels, brand, user_id, coalesce(price, 0) AS price
    FROM {{clean_events}} WHERE event_type = 'purchase'
),
filed AS (
    SELECT *, levels[:depth] AS path
    FROM (SELECT *, unnest(range(len(levels) + 1)) AS depth FROM bought)
),
branches AS (
    SELECT path, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
    FROM filed GROUP BY path
),
leaders AS (
    SELECT path, brand FROM filed WHERE brand IS NOT NULL GROUP BY path, brand
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY sum(price) DESC, brand) = 1
)
SELECT
    array_to_string(own.path, '.') AS branch, len(own.path)::INTEGER AS depth,
    own.purchases, own.buyers, own.revenue::DOUBLE AS revenue,
    own.revenue::DOUBLE / nullif(above.revenue, 0) AS revenue_share, brand AS top_brand
FROM branches AS own
JOIN branches AS above ON len(own.path) > 0 AND above.path = array_pop_back(own.path)
LEFT JOIN leaders ON leaders.path = own.path

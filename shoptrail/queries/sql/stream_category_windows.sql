SELECT
    time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    category,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{clean_events}})
WHERE event_type IN ('view', 'cart', 'purchase') AND event_time IS NOT NULL
GROUP BY window_start, category

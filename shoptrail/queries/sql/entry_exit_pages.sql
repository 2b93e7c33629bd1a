WITH placed AS (
    SELECT
        *,
        lag(page_id) OVER in_order IS NULL AS is_first,
        lead(page_id) OVER in_order IS NULL AS is_last,
        date_diff('second', action_time, lead(action_time) OVER in_order) AS dwell,
        count(DISTINCT page_id) OVER (PARTITION BY session_id) AS depth
    FROM {{page_visits}}
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id)
)
SELECT
    page_id,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (is_first) AS entries,
    count(*) FILTER (is_last) AS exits,
    count(DISTINCT session_id) FILTER (depth = 1) AS bounces,
    avg(dwell) AS avg_dwell_seconds
FROM placed
GROUP BY page_id

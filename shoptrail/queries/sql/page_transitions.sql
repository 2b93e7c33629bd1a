SELECT *, lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id) AS prev_page
FROM {{page_visits}}

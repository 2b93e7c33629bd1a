SELECT prev_page, page_id, count(DISTINCT session_id) AS sessions
FROM {{page_transitions}}
WHERE prev_page IS NOT NULL
GROUP BY prev_page, page_id

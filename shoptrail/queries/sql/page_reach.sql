SELECT page_id, count(DISTINCT session_id) AS sessions FROM {{page_visits}} GROUP BY page_id

SELECT
    t.prev_page AS from_page,
    t.page_id AS to_page,
    count(*) AS hops,
    count(DISTINCT t.session_id) AS hop_sessions,
    r.sessions AS from_sessions,
    hop_sessions / from_sessions AS convert_rate
FROM {{page_transitions}} AS t JOIN {{page_reach}} AS r ON r.page_id = t.prev_page
GROUP BY t.prev_page, t.page_id, r.sessions

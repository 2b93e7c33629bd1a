-- Conversion along pages 1 to 7, over the relation "actions".
SELECT
    page_id || '_' || (page_id + 1) AS page_flow,
    page_id::INTEGER AS step,
    count(DISTINCT session_id) AS from_sessions,
    count(DISTINCT session_id) FILTER (next_page = page_id + 1) AS hop_sessions,
    hop_sessions / from_sessions AS convert_rate
FROM (
    SELECT *, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id) AS next_page
    FROM actions
    WHERE session_id IS NOT NULL AND page_id IS NOT NULL
)
WHERE page_id BETWEEN 1 AND 6
GROUP BY page_id

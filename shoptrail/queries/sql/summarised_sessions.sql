-- One summary for each session of the relation "actions".
SELECT
    session_id,
    min(action_time) AS start_time,
    max(action_time) AS end_time,
    date_diff('second', start_time, end_time) AS visit_length,
    count(DISTINCT page_id) AS step_length,
    count(*) AS action_count,
    coalesce(string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword), '') AS search_keywords,
    coalesce(string_agg(DISTINCT click_category_id, ',' ORDER BY click_category_id), '')
        AS click_category_ids
FROM actions
WHERE session_id IS NOT NULL
GROUP BY session_id

-- The actions within each session task's dates and users; "kept" tells if their session is selected.
SELECT
    *,
    session_id IS NOT NULL AND coalesce(bool_or(
        len(keywords) + len(category_ids) = 0
        OR list_contains(keywords, search_keyword)
        OR list_contains(category_ids, click_category_id)
    ) OVER (PARTITION BY task_id, session_id), FALSE) AS kept
FROM {{actions_in_period}} SEMI JOIN {{cohort_members}} USING (task_id, user_id)

-- Each session's pages in order, with every run on one page collapsed to one visit.
SELECT
    session_id,
    page_id,
    row_number() OVER (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id) AS place
FROM {{page_transitions}}
WHERE prev_page IS DISTINCT FROM page_id

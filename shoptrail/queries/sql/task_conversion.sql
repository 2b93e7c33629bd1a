-- Conversion along each session task's flow, over the relation "actions".
WITH flows AS (
    SELECT
        task_id,
        [if(regexp_full_match(i, ' *[+-]?\d+ *'), try_cast(i AS BIGINT), NULL)
            FOR i IN string_split(target_page_flow, ',')] AS pages
    FROM {{task_parameters}}
    WHERE valid AND task_type = 'SESSION'
),
hops AS (
    SELECT task_id, pages[place] AS from_page, pages[place + 1] AS to_page, min(place)::INTEGER AS step
    FROM (SELECT *, generate_subscripts(pages, 1) AS place FROM flows)
    WHERE from_page IS NOT NULL AND to_page IS NOT NULL
    GROUP BY ALL
),
visits AS (
    SELECT
        task_id,
        session_id,
        page_id AS from_page,
        lead(page_id) OVER (
            PARTITION BY task_id, session_id ORDER BY action_time NULLS FIRST, page_id
        ) AS next_page
    FROM {{actions_in_period}}
    WHERE task_type = 'SESSION' AND session_id IS NOT NULL AND page_id IS NOT NULL
)
SELECT
    task_id,
    from_page || '_' || to_page AS page_flow,
    step,
    count(DISTINCT session_id) AS from_sessions,
    count(DISTINCT session_id) FILTER (next_page = to_page) AS hop_sessions,
    hop_sessions / from_sessions AS convert_rate
FROM hops JOIN visits USING (task_id, from_page)
GROUP BY task_id, from_page, to_page, step

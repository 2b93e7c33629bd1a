WITH RECURSIVE runs AS MATERIALIZED {{page_runs}},
reached AS (
    SELECT session_id, page_id, min(place) AS place FROM runs WHERE page_id = 1 GROUP BY ALL
    UNION ALL
    SELECT v.session_id, v.page_id, min(v.place)
    FROM reached AS r
    JOIN runs AS v ON v.session_id = r.session_id AND v.page_id = r.page_id + 1 AND v.place > r.place
    WHERE r.page_id < 7
    GROUP BY v.session_id, v.page_id
),
steps AS (
    SELECT page_id::INTEGER AS step, page_id, count(session_id) AS sessions
    FROM range(1, 8) AS flow (page_id) LEFT JOIN reached USING (page_id)
    GROUP BY page_id
)
SELECT
    *,
    sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS step_rate,
    sessions / nullif(first_value(sessions) OVER (ORDER BY step), 0) AS overall_rate
FROM steps

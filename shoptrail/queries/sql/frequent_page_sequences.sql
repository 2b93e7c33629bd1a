WITH RECURSIVE runs AS MATERIALIZED {{page_runs}},
total AS (SELECT count(DISTINCT session_id) FROM runs),
ends AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS pages, 0::BIGINT AS place FROM runs
    UNION ALL
    SELECT *
    FROM (
        SELECT e.session_id, list_append(e.pages, v.page_id) AS pages, min(v.place)
        FROM ends AS e JOIN runs AS v ON v.session_id = e.session_id AND v.place > e.place
        GROUP BY e.session_id, e.pages, v.page_id
    )
    QUALIFY count(*) OVER (PARTITION BY pages) >= greatest((FROM total) / 20, 10)
)
SELECT pages, count(*) AS sessions, count(*) / (FROM total) AS support
FROM ends
WHERE len(pages) > 0
GROUP BY pages

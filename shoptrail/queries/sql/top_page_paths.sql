WITH paths AS (
    SELECT
        session_id,
        page_id AS page_1,
        lead(page_id, 1) OVER (PARTITION BY session_id ORDER BY place) AS page_2,
        lead(page_id, 2) OVER (PARTITION BY session_id ORDER BY place) AS page_3
    FROM {{page_runs}}
),
counts AS (
    SELECT page_1, page_2, page_3, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
    FROM paths
    WHERE page_3 IS NOT NULL
    GROUP BY page_1, page_2, page_3
)
SELECT
    page_1, page_2, page_3,
    row_number() OVER (ORDER BY sessions DESC, occurrences DESC, page_1, page_2, page_3)::INTEGER AS rank,
    sessions, occurrences
FROM counts
QUALIFY rank <= 100

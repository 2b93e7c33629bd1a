-- The duration counters of the relation "stats" as labelled rows.
SELECT task_id, position, label, sessions, 100 * sessions / nullif(session_count, 0) AS share_pct
FROM (
    SELECT
        task_id,
        session_count,
        unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS position,
        unnest(['1-3s', '4-6s', '7-9s', '10-30s', '30-60s', '1-3m', '3-10m', '10-30m', '>30m']) AS label,
        unnest([
            visit_length_1s_3s, visit_length_4s_6s, visit_length_7s_9s, visit_length_10s_30s,
            visit_length_30s_60s, visit_length_1m_3m, visit_length_3m_10m, visit_length_10m_30m,
            visit_length_30m
        ]) AS sessions
    FROM stats
)

SELECT
    start_hour,
    row_number() OVER (PARTITION BY start_hour ORDER BY md5('42:' || session_id), session_id)::INTEGER
        AS draw_no,
    count(*) OVER (PARTITION BY start_hour) AS hour_sessions,
    session_id
FROM (SELECT session_id, hour(start_time)::INTEGER AS start_hour FROM {{session_metrics}})
WHERE start_hour IS NOT NULL
QUALIFY draw_no <= ceil(1000 * hour_sessions / count(*) OVER ())

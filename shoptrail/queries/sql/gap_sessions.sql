WITH timed AS (SELECT *, event_time AS moment FROM {{clean_events}})
SELECT
    user_id,
    visit_no,
    min(moment) AS start_time,
    max(moment) AS end_time,
    count(*) AS event_count,
    count(DISTINCT user_session) AS supplied_sessions
FROM {{numbered_visits}}
GROUP BY user_id, visit_no

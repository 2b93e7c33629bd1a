WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday
    FROM {{clean_events}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
starts AS (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM starts GROUP BY cohort_week)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS week_no,
    cohort_size,
    count(*) AS active_users,
    count(*) / cohort_size AS retention
FROM weeks JOIN starts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size

WITH members AS (
    SELECT
        session_id,
        coalesce(lower(sex), 'unknown') AS sex,
        coalesce(professional, 'unknown') AS professional,
        coalesce(city, 'unknown') AS city
    FROM {{clean_actions}} JOIN {{clean_users}} USING (user_id)
),
cells AS (
    SELECT session_id, grouping(sex, professional, city)::INTEGER AS level, sex, professional, city
    FROM members
    GROUP BY session_id, CUBE (sex, professional, city)
)
SELECT
    level,
    coalesce(sex, '*') AS sex,
    coalesce(professional, '*') AS professional,
    coalesce(city, '*') AS city,
    count(*) AS sessions,
    avg(coalesce(visit_length, 0)) AS avg_visit_length,
    avg(step_length) AS avg_step_length
FROM cells JOIN {{session_metrics}} USING (session_id)
GROUP BY ALL

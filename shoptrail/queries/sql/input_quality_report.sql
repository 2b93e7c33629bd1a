WITH known AS (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)
SELECT
    'shop_events' AS table_name,
    unnest(['no_user', 'no_session', 'bad_time', 'unknown_user', 'repeated_row']) AS check_name,
    unnest([
        count(*) - count(user_id), count(*) - count(user_session), count(*) - count(event_time),
        count(user_id) FILTER (user_id NOT IN (FROM known)),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events))
    ]) AS bad_rows,
    count(*) AS total_rows
FROM {{clean_events}}
UNION ALL
SELECT
    'visit_actions',
    unnest(['no_user', 'no_session', 'bad_time', 'unknown_user', 'repeated_row']),
    unnest([
        count(*) - count(user_id), count(*) - count(session_id), count(*) - count(action_time),
        count(user_id) FILTER (user_id NOT IN (FROM known)),
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_actions))
    ]),
    count(*)
FROM {{clean_actions}}
UNION ALL
SELECT
    'user_info',
    unnest(['no_user', 'repeated_user']),
    unnest([count(*) - count(user_id), count(user_id) - count(DISTINCT user_id)]),
    count(*)
FROM user_info

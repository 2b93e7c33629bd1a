WITH both_deliveries AS (
    SELECT
        late, product_id, category_id, price, user_id,
        nullif(trim(COLUMNS('^(event_time|event_type|category_code|brand|user_session)$'), ' '), '')
    FROM (
        SELECT *, FALSE AS late FROM shop_events
        UNION ALL BY NAME
        SELECT *, TRUE AS late FROM {{delivered_events}}
    )
),
on_time AS (SELECT * EXCLUDE (late) FROM both_deliveries WHERE NOT late),
stored AS MATERIALIZED (
    FROM on_time
    UNION ALL
    (SELECT * EXCLUDE (late) FROM both_deliveries WHERE late EXCEPT FROM on_time)
)
FROM (
    WITH shop_events AS (FROM stored),
    sizes AS (
        SELECT 'events' AS part, count(*) AS n FROM shop_events
        UNION ALL SELECT 'actions', count(*) FROM {{prepare_actions_job}}
        UNION ALL SELECT 'users', count(DISTINCT user_id) FROM shop_events
    )
    FROM {{raw_task_numbers}}
    UNION ALL
    SELECT task_id, 'store', part, 'rows', n FROM {{task_parameters}}, sizes WHERE valid
)

WITH counted AS {{clean_events}},
fresh AS (SELECT * EXCLUDE (file_name, line_no) FROM {{load_event_files}} EXCEPT FROM counted),
scoped AS (
    SELECT unnest(['old', 'new']) AS scope, * FROM counted UNION ALL SELECT 'new', * FROM fresh
),
tiers AS {{tiered_users}}
SELECT
    user_id, new_events, n.view_count, n.cart_count, n.purchase_count,
    n.total_spend::DOUBLE AS total_spend, o.user_level AS old_level, n.user_level AS new_level
FROM (SELECT user_id, count(*) AS new_events FROM fresh GROUP BY user_id)
JOIN (FROM tiers WHERE scope = 'new') AS n USING (user_id)
LEFT JOIN (FROM tiers WHERE scope = 'old') AS o USING (user_id)

WITH stored_log AS {{clean_actions}},
delivered AS (SELECT * EXCLUDE (file_name, line_no) FROM {{load_action_files}}),
tagged AS (
    SELECT date, 'stored' AS origin FROM stored_log
    UNION ALL SELECT date, 'delivered' FROM delivered
    UNION ALL SELECT date, 'added' FROM (FROM delivered EXCEPT FROM stored_log)
)
SELECT
    date,
    count(*) FILTER (origin = 'stored') AS stored_rows,
    count(*) FILTER (origin = 'delivered') AS delivered_rows,
    count(*) FILTER (origin = 'added') AS added_rows,
    stored_rows + added_rows AS total_rows
FROM tagged
GROUP BY date

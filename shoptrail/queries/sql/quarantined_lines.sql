WITH lines AS (
    SELECT 'action_lines' AS table_name, 13 AS width, * FROM action_lines
    UNION ALL SELECT 'event_lines', 9, * FROM event_lines
    UNION ALL SELECT 'user_lines', 7, * FROM user_lines
),
records AS (FROM {{csv_records}} WHERE len(field) = width)
SELECT * EXCLUDE (width)
FROM lines ANTI JOIN records USING (table_name, file_name, line_no)
WHERE NOT regexp_full_match(line, '\x{FEFF}? *\r?')

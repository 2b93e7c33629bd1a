WITH stored_users AS (
    FROM {{clean_users}}
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY username, name, age, professional, city, sex
    ) = 1
),
delivered AS (
    SELECT user_id, username, name, age, professional, city, sex
    FROM {{load_user_files}} JOIN user_lines USING (file_name, line_no)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS change FROM stored_users ANTI JOIN delivered USING (user_id)
UNION ALL
SELECT *, if(user_id IN (SELECT user_id FROM stored_users), 'updated', 'inserted') FROM delivered

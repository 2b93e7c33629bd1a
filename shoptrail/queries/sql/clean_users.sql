SELECT
    user_id,
    nullif(trim(username, ' '), '') AS username,
    nullif(trim(name, ' '), '') AS name,
    age,
    nullif(trim(professional, ' '), '') AS professional,
    nullif(trim(city, ' '), '') AS city,
    nullif(trim(sex, ' '), '') AS sex
FROM user_info

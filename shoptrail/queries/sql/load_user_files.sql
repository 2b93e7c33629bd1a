WITH lines AS (FROM user_lines)
SELECT
    file_name,
    line_no,
    number[1] AS user_id,
    nullif(trim(field[2], ' '), '') AS username,
    nullif(trim(field[3], ' '), '') AS name,
    try_cast(number[4] AS INTEGER) AS age,
    nullif(trim(field[5], ' '), '') AS professional,
    nullif(trim(field[6], ' '), '') AS city,
    nullif(trim(field[7], ' '), '') AS sex
FROM {{csv_records}}
WHERE len(field) = 7 AND text <> 'user_id,username,name,age,professional,city,sex'

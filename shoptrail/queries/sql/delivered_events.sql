-- The good lines of the event files, with their numbers parsed but otherwise as raw as shop_events.
WITH lines AS (FROM event_lines),
good AS MATERIALIZED (
    FROM {{csv_records}}
    WHERE len(field) = 9 AND text <> 'event_time,event_type,product_id,category_id,category_code,'
        || 'brand,price,user_id,user_session'
)
SELECT
    file_name, line_no, field[1] AS event_time, field[2] AS event_type, number[3] AS product_id,
    number[4] AS category_id, field[5] AS category_code, field[6] AS brand,
    CASE WHEN regexp_full_match(field[7], ' *[+-]?\d{1,8}(\.\d{1,2})? *')
        THEN try_cast(field[7] AS DECIMAL(10, 2)) END AS price,
    number[8] AS user_id, field[9] AS user_session
FROM good

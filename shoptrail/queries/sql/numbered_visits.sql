-- The rows of the relation "timed" that have a user and a "moment", with their visit_no.
SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY moment) AS visit_no
FROM (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY user_id ORDER BY moment), moment) AS pause
    FROM timed
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
)

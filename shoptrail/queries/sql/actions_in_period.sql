-- The rows of the relation "actions" beside each valid task whose dates they meet.
SELECT *
FROM {{task_parameters}} AS t
JOIN actions AS a
    ON (t.start_date IS NULL OR a.date >= t.start_date) AND (t.end_date IS NULL OR a.date <= t.end_date)
WHERE t.valid

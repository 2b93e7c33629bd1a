-- The users of each session task, among the relation "users".
SELECT DISTINCT t.task_id, u.user_id
FROM {{task_parameters}} AS t
JOIN users AS u
    ON (t.min_age <= 0 OR u.age >= t.min_age)
    AND (t.max_age >= 999 OR u.age <= t.max_age)
    AND (t.sex IS NULL OR lower(u.sex) = t.sex)
    AND (len(t.professions) = 0 OR list_contains(t.professions, u.professional))
    AND (len(t.cities) = 0 OR list_contains(t.cities, u.city))
WHERE t.valid AND t.task_type = 'SESSION' AND u.user_id IS NOT NULL

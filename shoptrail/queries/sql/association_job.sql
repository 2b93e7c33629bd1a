WITH mining_tasks AS (FROM {{task_parameters}} WHERE valid AND task_type = 'ASSOCIATION'),
threshold AS (SELECT coalesce(min(min_support), 1) AS min_support FROM mining_tasks),
rules AS (SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent) FROM {{mined_rules}})
SELECT
    task_id,
    row_number() OVER (
        PARTITION BY task_id
        ORDER BY round(confidence, 9) DESC, round(lift, 9) DESC, antecedent, consequent
    )::INTEGER AS rank,
    antecedent, consequent, support, confidence, lift
FROM mining_tasks JOIN rules ON freq >= min_support * basket_count AND confidence >= min_confidence
QUALIFY rank <= 20

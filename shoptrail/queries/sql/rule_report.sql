SELECT
    task_id,
    rank,
    antecedent,
    consequent,
    round((100 * confidence)::DECIMAL(30, 9), 1)::DOUBLE AS confidence_pct,
    round(lift::DECIMAL(30, 9), 2)::DOUBLE AS lift,
    round((100 * support)::DECIMAL(30, 9), 2)::DOUBLE AS support_pct
FROM {{association_job}}

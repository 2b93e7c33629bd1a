SELECT
    row_number() OVER (
        ORDER BY round(confidence, 9) DESC, round(lift, 9) DESC, antecedent, consequent
    )::INTEGER AS rank,
    *
FROM {{flatten_rules}}
QUALIFY rank <= 20

WITH buyers AS (
    SELECT user_id, list(DISTINCT category) AS bought
    FROM {{clean_events}}
    WHERE event_type = 'purchase' AND user_id IS NOT NULL
    GROUP BY user_id
),
candidates AS (
    SELECT user_id, consequent AS category, max(confidence) AS confidence
    FROM buyers
    JOIN {{association_rules}} ON list_has_all(bought, antecedent) AND NOT list_contains(bought, consequent)
    GROUP BY user_id, consequent
)
SELECT
    user_id,
    category,
    row_number() OVER (PARTITION BY user_id ORDER BY round(confidence, 9) DESC, category)::INTEGER AS rank,
    confidence
FROM candidates
QUALIFY rank <= 3

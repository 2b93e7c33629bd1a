-- The rows of the relation "actions" whose session shows interest in what is watched.
FROM actions
WHERE session_id IN (
    SELECT session_id
    FROM actions
    WHERE search_keyword IN ('spade', 'HOSE', 'Légère Spade', 'Garden Kit')
        OR click_category_id IN ('1', '2', '3', '4', '5')
)

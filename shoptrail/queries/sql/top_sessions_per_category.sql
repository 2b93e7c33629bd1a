SELECT
    category_id,
    rank AS category_rank,
    session_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INTEGER
        AS session_rank,
    count(*) AS click_count
FROM {{top_categories}} JOIN {{clean_actions}} ON click_category_id = category_id
WHERE session_id IS NOT NULL
GROUP BY category_id, rank, session_id
QUALIFY session_rank <= 10

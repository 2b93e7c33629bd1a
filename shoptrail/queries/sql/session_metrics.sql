SELECT * EXCLUDE (search_keywords, click_category_ids) FROM {{session_summaries}}

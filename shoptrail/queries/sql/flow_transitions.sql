FROM {{page_transitions}} WHERE prev_page BETWEEN 1 AND 6 AND page_id = prev_page::HUGEINT + 1

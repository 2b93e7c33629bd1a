SELECT
    user_id,
    session_id,
    action_time,
    split_part(list_name, '_', 1) AS kind,
    split_part(list_name, '_', 2) AS id_type,
    generate_subscripts(items, 1)::INTEGER AS position,
    unnest(items) AS item
FROM (UNPIVOT {{clean_actions}} ON COLUMNS('_ids$') INTO NAME list_name VALUE items)

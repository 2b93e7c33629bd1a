-- The numbers of the counters, rankings and rates, over the relations "actions" and "users".
SELECT task_id, 'session_aggr_stat' AS result_table, 'all' AS row_key, measure, value::DOUBLE AS value
FROM (UNPIVOT {{task_session_counters}} ON COLUMNS(* EXCLUDE (task_id)) INTO NAME measure VALUE value)
UNION ALL
SELECT task_id, 'top10_category', category_id, measure, value
FROM (UNPIVOT {{task_top_categories}} ON COLUMNS('_count$') INTO NAME measure VALUE value)
UNION ALL
SELECT task_id, 'page_convert_rate', page_flow, 'convert_rate', convert_rate FROM {{task_conversion}}

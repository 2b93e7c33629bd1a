FROM {{clean_actions}} WHERE list_has_any(order_category_ids, ['1', '2', '3', '4', '5'])

FROM {{clean_actions}} WHERE lower(search_keyword) IN ('spade', 'hose', 'légère spade', 'garden kit')

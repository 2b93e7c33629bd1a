FROM {{clean_actions}} WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'

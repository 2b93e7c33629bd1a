SELECT DISTINCT * FROM {{clean_events}} WHERE event_time IS NOT NULL

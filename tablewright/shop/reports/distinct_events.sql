SELECT DISTINCT * EXCLUDE (loaded_at) FROM shop_events

SELECT id, user_id, kind, event_time, loaded_at
FROM shop_events
QUALIFY rank() OVER (
    PARTITION BY id
    ORDER BY loaded_at < '2020-01-22', loaded_at < '2020-01-15', loaded_at < '2020-01-08'
) = 1

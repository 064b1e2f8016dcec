SELECT id, kind, event_time, loaded_at, 1 AS load_no
FROM shop_events
WHERE loaded_at < '2020-01-25' AND (kind = 'purchase' AND event_time >= '2020-01-22') IS NOT TRUE
UNION ALL
SELECT id, kind, event_time, loaded_at, 2
FROM shop_events
WHERE kind = 'purchase' AND loaded_at >= '2020-01-22'

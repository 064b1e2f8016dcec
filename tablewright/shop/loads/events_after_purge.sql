SELECT id, user_id, kind, event_time
FROM shop_events
WHERE (kind IN ('probe', 'view') AND event_time < '2020-01-15') IS NOT TRUE

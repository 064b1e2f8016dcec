SELECT id, user_id, kind, amount, event_time, event_time::DATE AS event_day
FROM shop_events
WHERE event_time >= '2020-01-01' AND event_time < '2020-01-30'

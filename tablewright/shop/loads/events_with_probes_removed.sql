SELECT id, kind, event_time,
       if(event_time >= '2020-01-10 06:00:00' AND event_time < '2020-01-14', 2, 1) AS load_no
FROM shop_events
WHERE load_no = 1 OR kind IS DISTINCT FROM 'probe'

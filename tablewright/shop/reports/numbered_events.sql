SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, event_time DESC NULLS LAST, id) AS row_no,
       user_id, event_time, id
FROM shop_events

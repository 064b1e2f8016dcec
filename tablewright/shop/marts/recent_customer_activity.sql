SELECT id AS customer_id,
       (
           SELECT count(*) FROM shop_events
           WHERE user_id = c.id AND event_time >= '2020-01-26' AND event_time < '2020-01-29'
       ) AS event_count,
       (
           SELECT count(*) FROM raw_orders
           WHERE user_id = c.id AND order_date >= '2020-01-26' AND order_date < '2020-01-29'
       ) AS order_count
FROM (SELECT DISTINCT id FROM raw_customers) c
WHERE event_count + order_count > 0

SELECT id, user_id, order_date,
       if(status = 'shipped' AND order_date < '2020-01-01', 'completed', status) AS status,
       1 AS revision
FROM raw_orders

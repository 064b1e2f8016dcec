SELECT id, user_id, order_date, status FROM raw_orders

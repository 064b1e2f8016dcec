SELECT id, user_id::VARCHAR AS user_id, order_date::TIMESTAMP AS order_date, status FROM raw_orders

SELECT id AS payment_id, order_id, payment_method, (amount * 0.01)::DECIMAL(38, 2) AS amount
FROM raw_payments

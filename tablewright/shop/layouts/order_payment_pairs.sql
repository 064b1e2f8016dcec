SELECT p.order_id, o.user_id, o.status, p.id AS payment_id, p.amount AS amount_cents
FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id

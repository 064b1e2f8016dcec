SELECT id AS payment_id, order_id, payment_method, amount AS amount_cents, method_group, fee_bps
FROM raw_payments LEFT JOIN payment_methods USING (payment_method)

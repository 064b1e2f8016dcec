SELECT order_id,
       string_agg(payment_method, ',' ORDER BY id NULLS FIRST, payment_method) AS methods,
       count(*) AS payment_count
FROM raw_payments
WHERE order_id IS NOT NULL
GROUP BY order_id

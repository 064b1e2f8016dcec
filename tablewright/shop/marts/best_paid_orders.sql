SELECT order_id, sum(amount)::BIGINT AS total_cents, count(amount) AS payment_count
FROM raw_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING payment_count > 0
ORDER BY total_cents DESC, order_id
LIMIT 100

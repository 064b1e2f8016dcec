SELECT order_id, sum(amount)::BIGINT AS total_cents,
       coalesce(sum(amount) FILTER (
           payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
       ), 0)::BIGINT AS known_cents
FROM raw_payments
WHERE order_id IN (SELECT id FROM raw_orders)
GROUP BY order_id
HAVING total_cents < 0 OR total_cents != known_cents

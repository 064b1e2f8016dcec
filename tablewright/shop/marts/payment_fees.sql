SELECT m.payment_method, method_group, count(amount) AS payment_count,
       coalesce(sum(amount), 0)::BIGINT AS charged_cents,
       (charged_cents * 0.0001 * fee_bps)::DECIMAL(38, 4) AS fee_cents
FROM payment_methods m
LEFT JOIN raw_payments p ON p.payment_method = m.payment_method AND amount > 0
GROUP BY m.payment_method, method_group, fee_bps

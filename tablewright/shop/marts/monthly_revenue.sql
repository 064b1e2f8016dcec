SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(*) AS order_count,
       sum((SELECT sum(amount) FROM raw_payments WHERE order_id = o.id))::BIGINT AS paid_cents
FROM raw_orders o
WHERE order_date >= '2018-07-01' AND order_date < '2020-02-01'
GROUP BY order_month, status

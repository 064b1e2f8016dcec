WITH payments AS (
    SELECT order_id, payment_method AS method, (amount * 0.01)::DECIMAL(38, 2) AS value
    FROM raw_payments
)
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status, paid.*
FROM raw_orders o,
LATERAL (
    SELECT sum(if(method = 'credit_card', value, 0)) AS credit_card_amount,
           sum(if(method = 'coupon', value, 0)) AS coupon_amount,
           sum(if(method = 'bank_transfer', value, 0)) AS bank_transfer_amount,
           sum(if(method = 'gift_card', value, 0)) AS gift_card_amount,
           sum(value) AS amount
    FROM payments
    WHERE payments.order_id = o.id
) paid

WITH ids AS (
    SELECT unnest(['stg_customers', 'mart_customers']) AS model_name, id FROM raw_customers
    UNION ALL SELECT unnest(['stg_orders', 'mart_orders']), id FROM raw_orders
    UNION ALL SELECT 'stg_payments', id FROM raw_payments
),
own_ids (model_name, column_name) AS (
    VALUES ('stg_customers', 'customer_id'), ('mart_customers', 'customer_id'),
           ('stg_orders', 'order_id'), ('mart_orders', 'order_id'), ('stg_payments', 'payment_id')
),
methods (method) AS (VALUES ('credit_card'), ('coupon'), ('bank_transfer'), ('gift_card')),
results (model_name, column_name, test_name, failures) AS (
    SELECT m.*, 'unique', (
        SELECT count(*) FROM (
            SELECT id FROM ids WHERE model_name = m.model_name AND id IS NOT NULL
            GROUP BY id HAVING count(*) > 1
        )
    )
    FROM own_ids m
    UNION ALL
    SELECT m.*, 'not_null', (SELECT count(*) - count(id) FROM ids WHERE model_name = m.model_name)
    FROM own_ids m
    UNION ALL
    SELECT unnest(['stg_orders', 'mart_orders']), 'status', 'accepted_values',
           count(DISTINCT status)
    FROM raw_orders
    WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
    UNION ALL
    SELECT 'stg_payments', 'payment_method', 'accepted_values', count(DISTINCT payment_method)
    FROM raw_payments
    WHERE payment_method NOT IN (SELECT method FROM methods)
    UNION ALL
    SELECT 'mart_orders', 'customer_id', 'relationships', count(user_id)
    FROM raw_orders o ANTI JOIN raw_customers c ON c.id = o.user_id
    UNION ALL
    SELECT 'mart_orders', 'customer_id', 'not_null', count(*) FROM raw_orders WHERE user_id IS NULL
    UNION ALL
    SELECT 'mart_orders', 'amount', 'not_null', count(*)
    FROM raw_orders o ANTI JOIN raw_payments p ON p.order_id = o.id AND p.amount IS NOT NULL
    UNION ALL
    SELECT 'mart_orders', method || '_amount', 'not_null', (
        SELECT count(*) FROM raw_orders o
        WHERE NOT EXISTS (
            SELECT 1 FROM raw_payments p
            WHERE p.order_id = o.id
              AND (p.amount IS NOT NULL OR p.payment_method IS DISTINCT FROM method)
        )
    )
    FROM methods
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results

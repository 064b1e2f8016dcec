SELECT column_name, (row_number() OVER ())::INT AS column_index,
       replace(lower(column_type), 'varchar', 'string') AS column_type, 0::BIGINT AS row_count
FROM (
    DESCRIBE
    SELECT p.order_id, o.order_date, c.first_name, p.payment_method, p.amount
    FROM raw_orders o
    JOIN raw_payments p ON p.order_id = o.id
    JOIN raw_customers c ON c.id = o.user_id
)

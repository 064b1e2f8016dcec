WITH paid_orders AS (
    SELECT o.*, (SELECT sum(amount) FROM raw_payments WHERE order_id = o.id) AS cents
    FROM raw_orders o
),
activity AS (
    SELECT user_id,
           min(order_date) AS first_order,
           max(order_date) AS most_recent_order,
           count(id) AS number_of_orders,
           (sum(cents)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS customer_lifetime_value
    FROM paid_orders
    GROUP BY user_id
)
SELECT c.id AS customer_id, c.first_name, c.last_name, activity.* EXCLUDE (user_id)
FROM raw_customers c
LEFT JOIN activity ON activity.user_id = c.id

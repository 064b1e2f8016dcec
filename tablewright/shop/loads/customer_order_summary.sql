WITH orders AS (
    SELECT * FROM order_batches
    QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)
)
SELECT user_id, count(DISTINCT id) AS order_count, min(order_date) AS first_order,
       max(order_date) AS most_recent_order, sum(item_count)::BIGINT AS item_total
FROM orders
WHERE user_id IS NOT NULL
GROUP BY user_id

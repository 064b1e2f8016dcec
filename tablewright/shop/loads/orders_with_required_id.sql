SELECT id, user_id, order_date, status, batch_no
FROM order_batches
WHERE batch_no NOT IN (SELECT batch_no FROM order_batches WHERE id IS NULL)
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id)

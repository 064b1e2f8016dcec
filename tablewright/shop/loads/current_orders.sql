SELECT id, user_id, order_date, status, batch_no
FROM order_batches
QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)

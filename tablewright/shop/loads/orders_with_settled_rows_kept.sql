SELECT id, user_id, order_date, status, batch_no
FROM order_batches
QUALIFY (
    id IS NOT NULL
    AND batch_no < max(batch_no) OVER (PARTITION BY id)
    AND order_date >= '2019-10-01'
    AND status != 'returned'
) IS NOT TRUE

SELECT id, status, channel, batch_no FROM order_batches WHERE channel IS NOT NULL

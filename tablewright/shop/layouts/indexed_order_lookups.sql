SELECT 'date_range' AS lookup, * FROM raw_orders
WHERE order_date BETWEEN '2019-11-25' AND '2019-12-02'
UNION ALL
SELECT 'status', * FROM raw_orders WHERE status = 'return_pending'

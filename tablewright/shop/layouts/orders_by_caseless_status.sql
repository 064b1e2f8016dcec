SELECT lower(status) AS status_key, count(*) AS order_count, count(DISTINCT status) AS spellings
FROM raw_orders
GROUP BY status_key

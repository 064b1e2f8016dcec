SELECT 'unique' AS test_name, id::VARCHAR AS failing_value, count(*) AS row_count
FROM shop_events GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', NULL, count(*) FROM shop_events WHERE event_time IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'accepted_values', kind, count(*)
FROM shop_events
WHERE kind NOT IN ('view', 'search', 'cart', 'login', 'purchase', 'probe')
GROUP BY kind
UNION ALL
SELECT 'relationships', user_id::VARCHAR, count(*)
FROM shop_events e ANTI JOIN raw_customers c ON c.id = e.user_id
WHERE user_id IS NOT NULL
GROUP BY user_id

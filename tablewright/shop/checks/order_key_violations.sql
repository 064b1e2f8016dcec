SELECT 'primary_key' AS constraint_name, id, user_id,
       if(id IS NULL OR user_id IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM raw_orders
GROUP BY id, user_id
HAVING problem = 'null_key' OR row_count > 1
UNION ALL
SELECT 'unique_key', id, NULL, 'duplicate', count(*)
FROM raw_orders
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1

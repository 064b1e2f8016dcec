WITH checked AS (
    SELECT batch_no,
           unnest(['id_positive', 'items_positive', 'date_not_future', 'user_exists'])
               AS constraint_name,
           unnest([
               id <= 0,
               item_count <= 0,
               order_date > loaded_at::DATE,
               user_id IS NOT NULL AND NOT EXISTS (FROM raw_customers c WHERE c.id = o.user_id)
           ]) AS is_broken
    FROM order_batches o
)
SELECT batch_no, constraint_name, count(*) AS checked_rows,
       count(*) FILTER (is_broken) AS violations
FROM checked
GROUP BY ALL

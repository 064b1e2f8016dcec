WITH newest (source_name, max_loaded_at) AS (
    SELECT 'shop_events', max(loaded_at) FROM shop_events
    UNION ALL SELECT 'order_batches', max(loaded_at) FROM order_batches
    UNION ALL SELECT 'visit_batches', max(loaded_at) FROM visit_batches
    UNION ALL SELECT 'order_extracts', max(extracted_at) FROM order_extracts
    UNION ALL SELECT 'profile_extracts', max(updated_at) FROM profile_extracts
)
SELECT *, date_sub('second', max_loaded_at, TIMESTAMP '2020-01-29 12:00:00') AS age_seconds,
       CASE
           WHEN max_loaded_at >= '2020-01-29 02:00:00' THEN 'pass'
           WHEN max_loaded_at >= '2020-01-28 12:00:00' THEN 'warn'
           ELSE 'error'
       END AS status
FROM newest

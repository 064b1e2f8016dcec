WITH runs AS (
    SELECT extracted_at AS run_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous,
           count(*) AS order_count
    FROM order_extracts
    GROUP BY extracted_at
),
unchanged AS (
    SELECT run_at, count(*) AS order_count
    FROM runs
    JOIN order_extracts new ON new.extracted_at = run_at
    JOIN order_extracts old ON old.extracted_at = previous AND old.id = new.id
    WHERE old.status IS NOT DISTINCT FROM new.status
    GROUP BY run_at
)
SELECT run_at, runs.order_count,
       (
           SELECT sum((amount * 0.01)::DECIMAL(38, 2))
           FROM order_extracts o JOIN raw_payments p ON p.order_id = o.id
           WHERE o.extracted_at = run_at
       ) AS paid_amount,
       runs.order_count - coalesce(unchanged.order_count, 0) AS versions_opened,
       lag(runs.order_count, 1, 0) OVER (ORDER BY run_at) - coalesce(unchanged.order_count, 0)
           AS versions_closed,
       (
           SELECT count(user_id)
           FROM order_extracts o ANTI JOIN raw_customers c ON c.id = o.user_id
           WHERE o.extracted_at = run_at
       ) AS orphan_orders
FROM runs
LEFT JOIN unchanged USING (run_at)

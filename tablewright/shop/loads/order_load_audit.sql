WITH superseded AS (
    SELECT lead(batch_no) OVER (PARTITION BY id ORDER BY batch_no) AS deleted_by, count(*) AS size
    FROM order_batches
    WHERE id IS NOT NULL
    GROUP BY id, batch_no
),
loads AS (
    SELECT batch_no, count(*) AS inserted,
           (SELECT coalesce(sum(size), 0) FROM superseded WHERE deleted_by = batch_no)::BIGINT
               AS deleted
    FROM order_batches
    GROUP BY batch_no
),
totals AS (
    SELECT *, (sum(inserted - deleted) OVER (ORDER BY batch_no))::BIGINT AS rows_after FROM loads
),
entries (batch_no, phase, target_rows, rows_deleted, rows_inserted) AS (
    SELECT batch_no, 'end', rows_after, deleted, inserted FROM totals
    UNION ALL
    SELECT batch_no, 'start', rows_after - inserted + deleted, NULL, NULL FROM totals
)
SELECT *, TIMESTAMP '2020-01-29 12:00:00' AS run_started_at FROM entries

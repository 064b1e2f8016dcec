WITH offered AS (
    SELECT id, user_id, status, id IS NOT NULL AND status IS NOT NULL AS clean,
           batch_no = (SELECT min(batch_no) FROM order_batches) AS is_first
    FROM order_batches
), after_1 AS (
    FROM offered WHERE is_first AND clean
), unclean AS (
    SELECT count(*) AS n FROM offered WHERE NOT is_first AND NOT clean
), after_2 AS (
    FROM after_1 UNION ALL FROM offered WHERE NOT is_first AND (SELECT n FROM unclean) = 0
), after_3 AS (
    FROM after_2 WHERE id NOT IN (SELECT id FROM offered WHERE NOT is_first AND clean)
    UNION ALL FROM offered WHERE NOT is_first AND clean
), stored AS (
    SELECT 1 AS step_no, id, user_id FROM after_1
    UNION ALL SELECT 2, id, user_id FROM after_2
    UNION ALL SELECT 3, id, user_id FROM after_3
    UNION ALL SELECT 4, id, user_id FROM after_3
    UNION ALL SELECT 5, id, CASE WHEN status != 'returned' THEN user_id END FROM after_3
), judged AS (
    SELECT step_no, id,
           user_id IS NULL OR count(*) OVER (PARTITION BY step_no, id, user_id) > 1 AS bad_pair,
           count(*) OVER (PARTITION BY step_no, id) > 1 AS bad_id
    FROM stored
), steps AS (
    SELECT step_no::INT AS step_no,
           CASE step_no WHEN 2 THEN (SELECT n FROM unclean)
                        WHEN 4 THEN (SELECT count(*) FROM after_3 WHERE status = 'returned')
                        ELSE 0 END AS violating_rows
    FROM range(1, 6) numbers (step_no)
)
SELECT step_no, violating_rows = 0 AS accepted, violating_rows, count(id) AS stored_rows,
       count(*) FILTER (bad_pair) AS primary_violations,
       count(*) FILTER (bad_id) AS unique_violations
FROM steps LEFT JOIN judged USING (step_no)
GROUP BY ALL

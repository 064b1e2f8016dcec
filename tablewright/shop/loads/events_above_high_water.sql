WITH runs (run_no, run_at) AS (
    VALUES (1, TIMESTAMP '2020-01-08'), (2, '2020-01-15'), (3, '2020-01-22'), (4, 'infinity')
),
marks AS (
    SELECT *, lag(newest) OVER (ORDER BY run_no) AS mark
    FROM (
        SELECT *, (SELECT max(event_time) FROM shop_events WHERE loaded_at < run_at) AS newest
        FROM runs
    )
)
SELECT id, event_time, loaded_at, run_no
FROM shop_events
JOIN marks ON loaded_at < run_at AND event_time > coalesce(mark, '-infinity')

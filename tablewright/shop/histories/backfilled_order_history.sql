WITH runs AS (
    SELECT extracted_at, row_number() OVER by_time AS run_no,
           lead(extracted_at) OVER by_time AS next_run
    FROM (SELECT DISTINCT extracted_at FROM order_extracts)
    WINDOW by_time AS (ORDER BY extracted_at)
),
sightings AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY id, user_id, order_date, status ORDER BY run_no
    ) AS streak
    FROM order_extracts JOIN runs USING (extracted_at)
)
SELECT id, user_id, order_date, status, min(extracted_at) AS valid_from,
       last(next_run ORDER BY run_no) AS valid_to
FROM sightings
GROUP BY id, user_id, order_date, status, streak

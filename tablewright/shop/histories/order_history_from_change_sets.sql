WITH runs AS (
    SELECT extracted_at, lag(extracted_at) OVER by_time AS previous_run,
           lead(extracted_at) OVER by_time AS next_run
    FROM (SELECT DISTINCT extracted_at FROM order_extracts)
    WINDOW by_time AS (ORDER BY extracted_at)
),
sightings AS (
    SELECT *, (
        lag(extracted_at) OVER by_id = previous_run
        AND lag(status) OVER by_id IS NOT DISTINCT FROM status
    ) IS NOT TRUE AS opens
    FROM order_extracts JOIN runs USING (extracted_at)
    WINDOW by_id AS (PARTITION BY id ORDER BY extracted_at)
),
versions AS (
    SELECT id, status, first(user_id ORDER BY extracted_at) AS user_id,
           first(order_date ORDER BY extracted_at) AS order_date,
           min(extracted_at) AS valid_from, last(next_run ORDER BY extracted_at) AS valid_to
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY extracted_at) AS version_no
        FROM sightings
    )
    GROUP BY id, status, version_no
)
SELECT id, user_id, status, md5(id || '|' || valid_from) AS scd_id, valid_from AS scd_updated_at,
       valid_from, valid_to
FROM versions

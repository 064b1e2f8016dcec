WITH runs AS (
    SELECT extracted_at, row_number() OVER in_turn AS run_no,
           lead(extracted_at) OVER in_turn AS next_at
    FROM (SELECT DISTINCT extracted_at FROM order_extracts)
    WINDOW in_turn AS (ORDER BY extracted_at)
), sightings AS (
    SELECT *, lag(run_no) OVER by_id IS DISTINCT FROM run_no - 1
              OR lower(lag(status) OVER by_id) IS DISTINCT FROM lower(status) AS opens
    FROM order_extracts JOIN runs USING (extracted_at)
    WINDOW by_id AS (PARTITION BY id ORDER BY run_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY run_no) AS version_no
    FROM sightings
)
SELECT id, user_id, order_date, status, extracted_at AS valid_from,
       first_value(next_at) OVER (PARTITION BY id, version_no ORDER BY run_no DESC) AS valid_to
FROM numbered
QUALIFY opens

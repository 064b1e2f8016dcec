-- Nothing is later than a null start, so an account that begins with one never changes.
WITH openings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM profile_extracts)
    WINDOW by_id AS (PARTITION BY id ORDER BY extracted_at),
           earlier AS (
               PARTITION BY id ORDER BY extracted_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )
    QUALIFY row_number() OVER by_id = 1
        OR first_value(updated_at) OVER by_id IS NOT NULL
            AND updated_at > max(updated_at) OVER earlier
)
SELECT id, email, tier, points, md5(concat(id, '|', updated_at)) AS scd_id,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM openings

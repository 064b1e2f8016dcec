WITH runs AS (
    SELECT extracted_at, lag(extracted_at) OVER by_time AS previous_run,
           lead(extracted_at) OVER by_time AS next_run
    FROM (SELECT DISTINCT extracted_at FROM profile_extracts)
    WINDOW by_time AS (ORDER BY extracted_at)
),
sightings AS (
    SELECT *, (
        lag(extracted_at) OVER by_key = previous_run
        AND lag(tier) OVER by_key IS NOT DISTINCT FROM tier
    ) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT id, email, tier, extracted_at FROM profile_extracts)
    JOIN runs USING (extracted_at)
    WHERE email IS NOT NULL
    WINDOW by_key AS (PARTITION BY id, email ORDER BY extracted_at)
),
versions AS (
    SELECT id, email, tier, min(extracted_at) AS valid_from,
           last(next_run ORDER BY extracted_at) AS valid_to
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id, email ORDER BY extracted_at) AS version_no
        FROM sightings
    )
    GROUP BY id, email, tier, version_no
),
live AS (
    SELECT *, md5(id || '|' || email || '|' || valid_from) AS scd_id,
           lead(valid_from) OVER (PARTITION BY id, email ORDER BY valid_from) AS next_from
    FROM versions
)
SELECT id, email, tier, false AS is_deleted, scd_id, valid_from, valid_to FROM live
UNION ALL
SELECT id, email, tier, true, md5(scd_id || '|' || valid_to), valid_to, next_from
FROM live
WHERE valid_to IS DISTINCT FROM next_from

-- Follows the open version of every id from run to run.
WITH RECURSIVE runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no
    FROM (SELECT DISTINCT extracted_at FROM profile_extracts)
),
sightings AS (
    SELECT DISTINCT run_no, id, email, tier, updated_at
    FROM profile_extracts JOIN runs USING (extracted_at)
    WHERE updated_at IS NOT NULL
),
states (id, run_no, version) AS (
    SELECT id, run_no,
           {email: email, tier: tier, is_deleted: false, valid_from: updated_at, opened_in: run_no}
    FROM sightings
    QUALIFY run_no = min(run_no) OVER (PARTITION BY id)
    UNION ALL
    SELECT states.id, runs.run_no,
           CASE
               WHEN s.id IS NULL AND NOT version.is_deleted THEN {
                   email: version.email, tier: version.tier, is_deleted: true,
                   valid_from: runs.extracted_at, opened_in: runs.run_no
               }
               WHEN s.id IS NOT NULL AND (version.is_deleted OR s.updated_at > version.valid_from)
               THEN {
                   email: s.email, tier: s.tier, is_deleted: false,
                   valid_from: greatest(s.updated_at, version.valid_from), opened_in: runs.run_no
               }
               ELSE version
           END
    FROM states
    JOIN runs ON runs.run_no = states.run_no + 1
    LEFT JOIN sightings s ON s.id = states.id AND s.run_no = runs.run_no
)
SELECT id, email, tier, is_deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY opened_in) AS valid_to
FROM (SELECT id, version.* FROM states WHERE run_no = version.opened_in)

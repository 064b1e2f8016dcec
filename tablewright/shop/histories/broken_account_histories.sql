WITH versions AS (
    SELECT id, hist_from, coalesce(nullif(hist_to, '2099-12-31'), 'infinity') AS hist_end
    FROM profile_history
),
neighbours AS (
    SELECT *, lead(hist_from) OVER (PARTITION BY id ORDER BY hist_from, hist_end) AS next_from
    FROM versions
)
SELECT id, count(*) AS version_count,
       count(*) FILTER (hist_end = 'infinity') AS open_count,
       count(*) FILTER (hist_end < hist_from) AS reversed_count,
       count(*) FILTER (hist_end > next_from) AS overlap_count,
       count(*) FILTER (hist_end < next_from) AS gap_count
FROM neighbours
GROUP BY id
HAVING open_count > 1 OR reversed_count + overlap_count + gap_count > 0
